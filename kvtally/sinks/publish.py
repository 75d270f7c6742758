"""Publishing text output so that readers see one run whole, and a failed run not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kvtally.sinks import text
from kvtally.sources.versions import VersionLog


def publish_lines(root: str, *parts: DataFrame) -> int:
    """Write ``table_id, line`` rows beside the earlier output and then switch readers over.

    The parts of a run are written one after the other and appear together.  If a write fails, its files are deleted and the earlier output stays.  So does the
    earlier output after a switch, for those who are still reading it.  Returns the run's number.
    """
    log = VersionLog(parts[0].sparkSession, f"{root}/runs")
    folder = f"{root}/lines/{uuid.uuid4().hex}"
    try:
        for number, lines in enumerate(parts):
            text.write_lines_per_table(lines, f"{folder}/part={number}")
        return log.add({"lines": folder}, after=max(log.numbers(), default=0))
    except Exception:
        path = log._path(folder)
        log._files.delete(path, True)
        raise


def published_lines(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """``table_id, line`` of the newest run published under ``root``, or of an earlier one."""
    log = VersionLog(spark, f"{root}/runs")
    number = run or max(log.numbers(), default=0)
    if not number:
        raise LookupError(f"nothing is published under {root}")
    return text.read_lines_per_table(spark, log.read(number)["lines"])
