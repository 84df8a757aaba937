"""Run one job from the command line and write or show its result.

    python -m shoplens high_value_customers /data/shop --out /data/out/hvc
    python -m shoplens revenue_trend /data/shop --show 20
    python -m shoplens --list

The session comes from ``SparkSession.builder.getOrCreate()``, so settings from
``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS`` apply; with spark-submit,
submit a script that calls ``shoplens.__main__.main()``.  With
``--input-bytes`` the runtime settings of ``session.scale_settings`` are applied.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import jobs
from .session import apply_settings, ensure_checkpoint_dir, scale_settings


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items() if inspect.isfunction(f) and f.__module__ == jobs.__name__ and n[0] != "_"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description="Run a shoplens job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder with one Parquet table per name")
    parser.add_argument("--out", help="write the result here (replacing earlier output)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--input-bytes", type=int, help="size of the input, to size shuffle partitions")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"give a job ({', '.join(job_names()[:3])}, ...) and a tables folder")

    builder = SparkSession.builder.appName(f"shoplens-{args.job}")
    spark = builder.getOrCreate()
    if args.input_bytes:
        apply_settings(spark, scale_settings(args.input_bytes, cores=spark.sparkContext.defaultParallelism))
    ensure_checkpoint_dir(spark)
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        writer = df.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.save(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
