"""Run one job over a folder of tables and write its result as Parquet.

    python -m tidemark JOB TABLES_DIR OUT_DIR [--master local[8]]
    python -m tidemark --list

JOB is a job function of ``tidemark.plans`` or ``tidemark.streaming.jobs``, for example
``click_watermark_progress`` or ``order_counts_5s_final``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = [
    "tidemark.plans.ingest",
    "tidemark.plans.positions",
    "tidemark.plans.monitoring",
    "tidemark.plans.lateness",
    "tidemark.plans.outages",
    "tidemark.plans.copies",
    "tidemark.plans.clicks",
    "tidemark.plans.sessions",
    "tidemark.plans.orders",
    "tidemark.streaming.jobs",
]


def jobs() -> dict:
    """Public functions taking ``(spark, tables_dir)`` in the job modules."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            takes_tables = [p.name for p in params[:2]] == ["spark", "tables_dir"]
            if takes_tables and optional_rest and str(signature.return_annotation) == "DataFrame":
                found.setdefault(attr, fn)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master for a local run (default: the cluster's)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables_dir or not args.out_dir:
        parser.error("give a known JOB, TABLES_DIR and OUT_DIR (see --list)")
    from tidemark.session import build_session, configure_session

    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession

        spark = configure_session(SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate())
    result = available[args.job](spark, args.tables_dir)
    result.write.mode("overwrite").parquet(args.out_dir)
    print(f"{args.job}: wrote {args.out_dir}")


if __name__ == "__main__":
    main()
