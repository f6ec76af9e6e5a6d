"""Run one job from the command line.

    spark-submit --py-files orderlens.zip -m orderlens best_clients /data/retail --output /out/best
    python -m orderlens hourly_spending /data/retail

The session comes from the environment (``spark-submit`` or ``spark-defaults.conf``). Without
``--output`` the first rows are printed; with it the result is written in the chosen format and
the command fails if the target exists.

``python -m orderlens feeds --help`` describes the jobs that read feed files.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import catalog, feeds


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__
    )


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["feeds"]:
        return feeds.main(argv[1:])
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=available_jobs(), help="job to run")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet dataset per table")
    parser.add_argument("--output", help="where to write the result (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate()
    result = getattr(catalog, args.job)(spark, args.data_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
