"""Run one job over a folder of input tables and write its result.

    python -m moderato JOB TABLES_DIR OUTPUT [--format parquet]
    spark-submit moderato/__main__.py moderation.moderate_feed_batch /data/tables /data/out

OUTPUT must not exist yet. JOB is ``<module>.<function>`` under ``moderato.plans`` (for example
``ingest.ingest_comments`` or ``training.train_and_evaluate``); ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import DataFrame

from moderato.session import build_session

MODULES = ["ingest", "lake", "links", "moderation", "text", "training"]


def available_jobs() -> list[str]:
    """Every public ``(spark, tables_dir)`` function of the plan modules."""
    jobs = []
    for name in MODULES:
        module = importlib.import_module(f"moderato.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if (list(signature.parameters)[:2] == ["spark", "tables_dir"]
                    and returns in ("DataFrame", DataFrame)):
                jobs.append(f"{name}.{fname}")
    return sorted(jobs)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moderato", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="print the available jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available_jobs()))
        return
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in available_jobs():
        parser.error(f"unknown job {args.job}; see --list")
    module_name, function_name = args.job.split(".")
    job = getattr(importlib.import_module(f"moderato.plans.{module_name}"), function_name)
    spark = build_session(f"moderato {args.job}")
    writer = job(spark, args.tables_dir).write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
