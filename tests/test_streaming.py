"""Streams give the batch answer once their input is consumed, and resume without double counting."""

from __future__ import annotations

import os
from ccpivot.plans import graph as graph_jobs
from ccpivot.streaming.degrees import vertex_degrees_stream
from ccpivot.streaming.edge_files import edge_files_stream_load, quarantined_files
from ccpivot.streaming.common import StreamState
from ccpivot.streaming.trial_summary import trial_summary_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_vertex_degrees_stream_matches_batch(spark, data_dir, out_dir):
    tables = f"{data_dir}/sf0.001"
    got = rows(vertex_degrees_stream(spark, tables, state_dir=os.path.join(out_dir, "deg")))
    assert got == rows(graph_jobs.vertex_degrees(spark, tables))


def test_trial_summary_stream_takes_new_files_once(spark, out_dir):
    # Made-up log lines arriving as two part files of one table folder.
    tables = os.path.join(out_dir, "tables")
    table = os.path.join(tables, "trial_lines.parquet")
    first = spark.createDataFrame([("g", "1:10"), ("g", "2:7"), ("h", "5:3")], "graph string, line string")
    first.coalesce(1).write.parquet(table)
    state = os.path.join(out_dir, "state")
    got = {r.graph: (r.trials, r.best_seed, r.best) for r in trial_summary_stream(spark, tables, state_dir=state).collect()}
    assert got == {"g": (2, 2, 7), "h": (1, 5, 3)}
    second = spark.createDataFrame([("g", "3:4\r"), ("g", "2:7"), ("g", "junk")], "graph string, line string")
    second.coalesce(1).write.mode("append").parquet(table)
    got = {r.graph: (r.trials, r.best_seed, r.best, r.mean) for r in trial_summary_stream(spark, tables, state_dir=state).collect()}
    assert got == {"g": (3, 3, 4, 7.0), "h": (1, 5, 3, 3.0)}
    again = {r.graph: (r.trials, r.best_seed, r.best, r.mean) for r in trial_summary_stream(spark, tables, state_dir=state).collect()}
    assert again == got


def test_vertex_degrees_stream_adds_new_files(spark, out_dir):
    tables = os.path.join(out_dir, "tables")
    table = os.path.join(tables, "edges.parquet")
    spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long").coalesce(1).write.parquet(table)
    state = os.path.join(out_dir, "state")
    assert rows(vertex_degrees_stream(spark, tables, state_dir=state)) == [(1, 1), (2, 2), (3, 1)]
    spark.createDataFrame([(2, 2), (4, 1)], "src long, dst long").coalesce(1).write.mode("append").parquet(table)
    assert rows(vertex_degrees_stream(spark, tables, state_dir=state)) == [(1, 2), (2, 4), (3, 1), (4, 1)]


def test_edge_file_stream_withdraws_a_file_when_a_bad_line_arrives(spark, out_dir):
    tables = os.path.join(out_dir, "tables")
    table = os.path.join(tables, "edge_lines.parquet")
    schema = "file string, line_no long, line string"
    spark.createDataFrame([("a", 1, "1,2"), ("a", 2, "2,3"), ("b", 1, "5,4")], schema).coalesce(1).write.parquet(table)
    state = os.path.join(out_dir, "state")
    assert rows(edge_files_stream_load(spark, tables, state_dir=state)) == [("a", 1, 1, 2), ("a", 2, 2, 3), ("b", 1, 4, 5)]
    # A made-up malformed line for file a arrives later.
    spark.createDataFrame([("a", 3, "3;4"), ("b", 2, "6,5\r")], schema).coalesce(1).write.mode("append").parquet(table)
    assert rows(edge_files_stream_load(spark, tables, state_dir=state)) == [("b", 1, 4, 5), ("b", 2, 5, 6)]
    bad = rows(quarantined_files(StreamState(spark, "x", state)))
    assert bad == [("a", 3)]
