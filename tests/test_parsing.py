"""Strict line parsing, landed edge files, trial logs and file round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ccpivot.functions.parsing import edge_line_ends

# Made-up lines for the test: valid ones, then every malformed kind.
EDGE_LINES = [
    ("1,2", (1, 2)),
    ("1,2\r", (1, 2)),
    ("1,2,0.731", (1, 2)),
    ("5,3,note=" + "x" * 5000, (5, 3)),
    ("+7,-8", (7, -8)),
    ("9223372036854775807,0", (9223372036854775807, 0)),
    ("1,2\r\r", None),
    ("1, 2", None),
    ("1", None),
    ("1,", None),
    ("a,b", None),
    ('"1","2"', None),
    ("", None),
    ("src,dst", None),
    ("# comment", None),
    ("1\t2", None),
    ("1;2", None),
    ("1.0,2", None),
    ("9223372036854775808,1", None),
    ("١,2", None),
]


def test_edge_line_fields(spark):
    df = spark.createDataFrame([(line,) for line, _ in EDGE_LINES], "line string")
    a, b = edge_line_ends(F.col("line"))
    got = [(r.a, r.b) for r in df.select(a.alias("a"), b.alias("b")).collect()]
    for (line, want), (x, y) in zip(EDGE_LINES, got):
        assert ((x, y) if x is not None and y is not None else None) == want, line
