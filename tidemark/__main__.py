"""Run one job from the command line.

    python -m tidemark films.actors_scd_backfill /data/raw --show 20
    python -m tidemark web.web_sessions_batch /data/raw --out /data/sessions
    python -m tidemark hosts.hosts_cumulated_load /data/raw --set as_of=2023-02-05

The job is named as <plans module>.<function>; its result is shown or
written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import json

from tidemark.session import build_session


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run one tidemark job.")
    parser.add_argument("job", help="job as <module>.<function>, e.g. films.actor_quality_class")
    parser.add_argument("source", help="folder holding the raw <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--set", action="append", default=[], type=_option, metavar="NAME=VALUE",
                        help="a parameter of the job; true, false, null and numbers as in JSON, all else is text")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidemark.plans.{module_name}"), function_name)
    spark = build_session(f"tidemark {args.job}", args.master)
    result = job(spark, args.source, **dict(args.set))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
