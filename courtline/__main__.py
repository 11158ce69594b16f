"""Run one courtline job from the command line (or through spark-submit).

    python -m courtline team_training_dataset /data/source /data/out/training
    spark-submit --master yarn courtline/__main__.py request_rates_from_log /data/source /data/out/rates

The job reads the source folder's tables and writes its result as Parquet to
the output folder (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtline.plans import feature_process, features, ingestion, integrity, monitor, scoring, snapshot, training


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Jobs by name: every ``run_*`` function of the plan modules that needs only a session and a source folder."""
    found = {}
    for module in (features, feature_process, training, integrity, ingestion, scoring, monitor, snapshot):
        for attr in dir(module):
            if attr.startswith("run_"):
                job = getattr(module, attr)
                needed = [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty]
                if needed == ["spark", "source_dir"]:
                    found[attr[len("run_"):]] = job
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="courtline", description="Run one courtline job and write its result as Parquet.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source", help="folder holding the source tables (<name>.parquet)")
    parser.add_argument("output", help="new folder for the job's result")
    parser.add_argument("--master", default=None, help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    from courtline.session import build_session

    spark = build_session(args.master, f"courtline-{args.job}")
    known[args.job](spark, args.source).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
