"""Run one job from the command line or ``spark-submit``.

    python -m rookline JOB FOLDER [--out PATH] [--show N]

JOB is the name of a job in ``rookline.plans`` (for example
``common_openings``, ``ingest_archives`` or ``train_outcome_model``);
FOLDER holds the input tables. With ``--out`` the result is written as
Parquet, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse

from rookline.plans import archive_jobs, lasting_store, model_jobs, moves_jobs, reports, saved_queries, store_jobs, stream_jobs
from rookline.session import build_session

MODULES = [reports, moves_jobs, lasting_store, store_jobs, model_jobs, stream_jobs, archive_jobs, saved_queries]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rookline")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
