"""The command-line jobs on small text files."""

from __future__ import annotations

import os

from ccpivot.__main__ import main

BRIDGE = "1,2\n1,3\n2,3\n3,4\n4,5\n4,6\n5,6\n"


def write(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_cluster_search_verify_and_summary(spark, out_dir, capsys):
    graph = write(os.path.join(out_dir, "bridge.csv"), BRIDGE)
    assert main(["cluster", graph, os.path.join(out_dir, "out"), "--seed", "42"]) == 0
    assert "disagreements: 1" in capsys.readouterr().out
    assert main(["cluster", graph, os.path.join(out_dir, "out")]) == 1

    log = os.path.join(out_dir, "log")
    assert main(["search", graph, log, "--trials", "3", "--first-seed", "42"]) == 0
    assert capsys.readouterr().out.split() == ["42:1", "43:1", "44:4"]
    assert main(["summary", log]) == 0
    assert "best_seed: 42 best: 1" in capsys.readouterr().out

    clustering = write(os.path.join(out_dir, "c.csv"), "1,1\n2,1\n3,1\n4,4\n5,4\n6,4\n")
    assert main(["verify-clustering", graph, clustering, "--strict"]) == 0
    assert "status: ok" in capsys.readouterr().out
    matching = write(os.path.join(out_dir, "m.csv"), "1,2\n2,3\n")
    assert main(["verify-matching", graph, matching]) == 1
    assert "status: not_matching" in capsys.readouterr().out
