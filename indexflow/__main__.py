"""Run a declarative job from a JSON file: ``python -m indexflow job.json --environment prod``.

The file holds ``{"stages": [...]}``.  Every stage is checked first; on any
argument error all errors are printed and nothing runs.  In a streaming job
the command waits for the started queries.
"""

from __future__ import annotations

import argparse
import json
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="indexflow", description="Run a list of extract and load stages.")
    parser.add_argument("config", help="JSON file with {\"stages\": [...]}")
    parser.add_argument("--environment", default="test", help="run the stages that list this environment")
    parser.add_argument("--streaming", action="store_true", help="loads start streaming queries")
    parser.add_argument("--immutable-views", action="store_true", help="publishing a taken view name fails")
    parser.add_argument("--format", default="parquet", help="index format when a stage's params name none")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from indexflow import ConfigErrors, JobContext, StageFailure, run_job

    with open(args.config, encoding="utf-8") as f:
        config = json.load(f)
    spark = SparkSession.builder.appName("indexflow").getOrCreate()
    context = JobContext(environment=args.environment, streaming=args.streaming, immutable_views=args.immutable_views)
    try:
        run = run_job(spark, config, context, format=args.format)
    except ConfigErrors as errors:
        print(errors, file=sys.stderr)
        return 2
    except StageFailure as failure:
        print(f"{failure}\nstage detail: {json.dumps(failure.detail, default=str)}", file=sys.stderr)
        return 1
    for pos, result in run.results:
        print(json.dumps({"stage": pos, **{k: v for k, v in result.detail.items() if k != "params"}}, default=str))
    for _pos, result in run.results:
        if result.query is not None:
            result.query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
