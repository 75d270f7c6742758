"""Reading and writing INSERT dumps."""

import glob
import os

import pytest

# A small dump made up for the test: comments, DDL over several lines, INSERTs
# over one or two lines with odd spacing and case, carriage returns, two
# statements on one line, a null value, a repeated key and deliberately
# malformed INSERTs.
DUMP = [
    "-- a comment; with a semicolon",
    "",
    "DROP TABLE IF EXISTS ks.t1;",
    "CREATE TABLE IF NOT EXISTS ks.t1 (",
    "    num_key bigint,",
    "    PRIMARY KEY (num_key));",
    "INSERT INTO ks.t1 (num_key, num_val)",
    "VALUES (0, 10);",
    "insert into KS.T1 (num_key, num_val) values (1, -3);\r",
    "INSERT INTO ks.t1 (num_key, num_val)\r",
    "    VALUES (  2 ,  null);",
    "INSERT INTO ks.t1 (num_key, num_val) VALUES (3, 4); INSERT INTO ks.t2 (num_key, num_val)",
    "VALUES (0, 5);",
    "INSERT INTO ks.t1 (num_key, num_val)",
    "VALUES (4 5);",
    "INSERT INTO ks.t1 (num_key, num_val) VALUES (5, 38x);",
    "INSERT INTO ks.t1 (num_key, num_val) VALUES ('6', 1);",
    "INSERT INTO ks.t1 (num_key, num_val) VALUES (7);",
    "INSERT INTO ks.t1 (num_key, num_val) VALUES (0, 11);",
    "INSERT INTO ks.t1 (num_key, num_val) VALUES (99999999999999999999, 1);",
    "-- " + "x" * 5000,
]

EXPECTED_ROWS = [
    ("d.cql", 7, "t1", 0, 10), ("d.cql", 9, "t1", 1, -3), ("d.cql", 10, "t1", 2, None),
    ("d.cql", 12, "t1", 3, 4), ("d.cql", 12, "t2", 0, 5), ("d.cql", 19, "t1", 0, 11),
]
EXPECTED_QUARANTINE = {(14, "malformed"), (16, "malformed"), (17, "malformed"),
                       (18, "malformed"), (20, "number_out_of_range")}


def _lines(spark, lines, name="d.cql"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_statements_are_stored_by_status_and_the_session_keeps_its_settings(spark, scratch):
    from kvtally.plans.jobs import parse_dump_staged

    key = "spark.sql.maxConcurrentOutputFileWriters"
    old = spark.conf.get(key)
    stored = parse_dump_staged(_lines(spark, DUMP), scratch)
    assert {r.status: r["count"] for r in stored.groupBy("status").count().collect()} == {"row": 6, "ddl": 2, "quarantine": 5}
    assert spark.conf.get(key) == old
