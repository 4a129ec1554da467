"""Run one named job and write its result as parquet.

    python -m partgather JOB DATA_DIR OUTPUT [--work FOLDER] [--master local[*]] [--list]

JOB is the name of a job function in ``partgather.plans`` or
``partgather.streaming.jobs`` (for example ``filter_completed`` or
``stream_running_aggregates``); DATA_DIR holds the input tables as
``<name>.parquet``. On a cluster, launch this module through ``spark-submit``
with the package on the Python path, and set ``spark.checkpoint.dir`` to a
shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from partgather.plans import gather_jobs, replay_jobs, split_jobs, table_jobs, topic_jobs
from partgather.streaming import jobs as stream_jobs

MODULES = (gather_jobs, replay_jobs, split_jobs, table_jobs, topic_jobs, stream_jobs)


def job_names() -> list[str]:
    """Public job functions of (spark, data_dir)."""
    names = set()
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                names.add(name)
    return sorted(names)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and name in job_names():
            return fn
    raise SystemExit(f"unknown job {name!r}; see --list")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="partgather", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--work", default=None, help="folder of the tables that the job keeps; named again, the job continues them")
    parser.add_argument("--master", default=None, help="Spark master; defaults to the submitting environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    job = find_job(args.job)
    if args.work and "work" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables, so it takes no --work")
    from pyspark.sql import SparkSession

    from partgather.session import local_session

    if args.master and args.master.startswith("local"):
        spark = local_session(app=f"partgather-{args.job}", cores=args.master[len("local[") : -1] or "*")
    else:
        builder = SparkSession.builder.appName(f"partgather-{args.job}")
        spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    result = job(spark, args.data_dir, **({"work": args.work} if args.work else {}))
    result.write.mode("errorifexists").parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
