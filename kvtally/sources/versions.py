"""Numbered versions of a folder's content, each described by a small file.

Data is written first, into folders of its own; a version then names the folders
that belong to it.  Readers look only at the folders that a version names, so
they see a version whole or not at all, and data that a failed job left behind
belongs to none.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession


class VersionConflict(RuntimeError):
    """Another program has added a version in the meantime."""


class VersionLog:
    """The versions under ``folder``, numbered from 1.

    A version is put in place by a rename, which the file system must do at once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        path = self._path(self.folder)
        self._known: dict[int, dict] = {}  # versions never change
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"

    def numbers(self) -> list[int]:
        """All version numbers, ascending."""
        folder = self._path(self.folder)
        if not self._files.exists(folder):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(folder))
        return sorted(int(name[:-5]) for name in names if re.fullmatch(r"\d+\.json", name))

    def read(self, number: int) -> dict:
        if number not in self._known:
            self._known[number] = json.loads(self.spark.read.text(self._file(number), wholetext=True).first()[0])
        return self._known[number]

    def add(self, content: dict, after: int) -> int:
        """Store ``content`` as the version that follows ``after``."""
        number = after + 1
        draft, final = self._path(f"{self.folder}/.{uuid.uuid4().hex}"), self._path(self._file(number))
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            self._files.delete(draft, False)
            raise VersionConflict(f"version {number} under {self.folder} exists already")
        self._known[number] = content
        return number

    def size(self, folder: str) -> int:
        """Bytes under ``folder``."""
        return self._files.getContentSummary(self._path(folder)).getLength()
