"""Command-line jobs over text files, for use with ``spark-submit``.

    python -m ccpivot cluster GRAPH OUT [--seed S]
    python -m ccpivot search GRAPH LOG --trials N [--first-seed S] [--batch-size B]
    python -m ccpivot verify-clustering GRAPH CLUSTERING [--strict]
    python -m ccpivot verify-matching GRAPH MATCHING
    python -m ccpivot summary LOG

Inputs are headerless ``u,v`` / ``vertex,cluster`` text; the session comes
from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings such
as ``spark.checkpoint.dir`` apply.
"""

from __future__ import annotations

import argparse
import secrets
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ccpivot", description="Correlation clustering on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("cluster", help="cluster a graph with PIVOT and write id,cluster lines")
    c.add_argument("graph")
    c.add_argument("out")
    c.add_argument("--seed", type=int, default=None, help="default: drawn at random and reported")
    s = sub.add_parser("search", help="run consecutive seeds, appending seed:disagreements to a log")
    s.add_argument("graph")
    s.add_argument("log")
    s.add_argument("--trials", type=int, required=True)
    s.add_argument("--first-seed", type=int, default=None)
    s.add_argument("--batch-size", type=int, default=4)
    v = sub.add_parser("verify-clustering", help="check and score a clustering")
    v.add_argument("graph")
    v.add_argument("clustering")
    v.add_argument("--strict", action="store_true")
    m = sub.add_parser("verify-matching", help="check a proposed matching")
    m.add_argument("graph")
    m.add_argument("matching")
    t = sub.add_parser("summary", help="summarise a trial log")
    t.add_argument("log")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ccpivot {args.command}").getOrCreate()
    from ccpivot.operators import search, validate
    from ccpivot.operators.pivot import pivot_clustering, pivot_scores
    from ccpivot.scratch import path_exists
    from ccpivot.sources import text

    if args.command == "cluster":
        if path_exists(spark, args.out):
            print(f"output folder {args.out} already exists", file=sys.stderr)
            return 1
        seed = args.seed if args.seed is not None else secrets.randbelow(2**63 - 1)
        print(f"seed: {seed}")
        result = pivot_clustering(text.read_edges(spark, args.graph), seed)
        text.write_clustering(result.clustering(), args.out)
        row = pivot_scores(result).collect()[0]
        print(f"vertices: {row.vertices} clusters: {row.clusters} rounds: {row.rounds} disagreements: {row.disagreements}")
    elif args.command == "search":
        first = args.first_seed if args.first_seed is not None else secrets.randbelow(2**31 - 1)
        seeds = list(range(first, first + args.trials))
        trials = search.seed_trials(text.read_edges(spark, args.graph), seeds, log_path=args.log,
                                    batch_size=args.batch_size)
        for r in trials.orderBy("seed").collect():
            print(f"{r.seed}:{r.disagreements}")
    elif args.command == "verify-clustering":
        clustering = text.read_clustering(spark, args.clustering).withColumn("run", F.lit(1).cast("long"))
        row = validate.verify_clusterings(text.read_edges(spark, args.graph), clustering, strict=args.strict).collect()[0]
        print(f"status: {row.status} duplicates: {row.duplicates} missing: {row.missing} extra: {row.extra} "
              f"disagreements: {row.disagreements}")
        return 0 if row.status == "ok" or (row.status == "vertex_mismatch" and not args.strict) else 1
    elif args.command == "verify-matching":
        matching = text.read_matching(spark, args.matching).withColumn("proposal", F.lit(1).cast("long"))
        row = validate.verify_matchings(text.read_edges(spark, args.graph), matching).collect()
        if not row:
            print("status: ok size: 0")
            return 0
        r = row[0]
        print(f"status: {r.status} duplicates: {r.duplicates} foreign_edges: {r.foreign_edges} "
              f"overmatched: {r.overmatched} size: {r.size}")
        return 0 if r.status == "ok" else 1
    elif args.command == "summary":
        trials = text.read_trials(spark, args.log).withColumn("graph", F.lit(args.log))
        for r in search.trial_summary(trials).collect():
            print(f"trials: {r.trials} best_seed: {r.best_seed} best: {r.best} mean: {r.mean:.3f} "
                  f"emar: {r.emar} tail_bound: {r.tail_bound:.4g}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
