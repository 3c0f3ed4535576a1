"""Jobs that write files refuse an existing folder before any work, and write what they return."""

from __future__ import annotations

import os
import time

import pytest
from ccpivot.plans import pivot as pivot_jobs


def test_cluster_graph_refuses_existing_folder_first(spark, data_dir, out_dir):
    target = os.path.join(out_dir, "taken")
    os.makedirs(target)
    t = time.time()
    with pytest.raises(FileExistsError):
        pivot_jobs.cluster_graph(spark, f"{data_dir}/sf0.001", output_dir=target)
    assert time.time() - t < 5
    assert os.listdir(target) == []


def test_cluster_graph_writes_headerless_lines(spark, data_dir, out_dir):
    target = os.path.join(out_dir, "clusters")
    df = pivot_jobs.cluster_graph(spark, f"{data_dir}/sf0.001", output_dir=target)
    lines = []
    for name in os.listdir(target):
        if name.startswith("part-"):
            with open(os.path.join(target, name)) as f:
                lines += f.read().splitlines()
    assert len(lines) == df.count() > 0
    assert all(line.count(",") == 1 and line.replace(",", "").lstrip("-").isdigit() for line in lines)


def test_best_seed_clustering_refuses_existing_folder(spark, data_dir, out_dir):
    with pytest.raises(FileExistsError):
        pivot_jobs.best_seed_clustering(spark, f"{data_dir}/sf0.001", output_dir=out_dir)


def test_pivot_rejects_missing_endpoint(spark):
    from ccpivot.operators.pivot import pivot_clustering

    # A made-up edge row with a missing endpoint.
    bad = spark.createDataFrame([(1, 2), (3, None)], "src long, dst long")
    with pytest.raises(Exception):
        pivot_clustering(bad, seed=1)
