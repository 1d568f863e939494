"""Run one job and write its result as Parquet to a new folder.

    spark-submit --py-files costlens.zip costlens/plans/run.py \\
        cost_by_env /data/costs /data/out/cost_by_env-2024-12 --period 2024-12

The job name is any public job of :mod:`costlens.plans.cost_jobs`,
:mod:`costlens.plans.inventory_jobs` or :mod:`costlens.plans.publish`. Monthly
jobs accept ``--period``; ``flat_export`` accepts a range of export times and
of partitions.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from costlens.plans import cost_jobs, inventory_jobs, publish

OPTIONS = {
    "period": "report month yyyy-MM",
    "lo": "only lines exported after this time",
    "hi": "only lines exported up to this time",
    "first_partition": "first partition to read, yyyy-MM-dd",
    "last_partition": "last partition to read, yyyy-MM-dd",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job by name."""
    found = {}
    for module in (cost_jobs, inventory_jobs, publish):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            is_job = list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame"
            if fn.__module__ == module.__name__ and not name.startswith("_") and is_job:
                found[name] = fn
    return found


def main(argv: Sequence[str] | None = None) -> str:
    """Parse the command line, run the job, write its result; returns the output folder."""
    parser = argparse.ArgumentParser(description="Run a costlens job and write its result as Parquet.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir", help="folder holding billing_lines, env_registry, ... tables")
    parser.add_argument("out", help="new folder for the result (must not exist)")
    for name, text in OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=text)
    args = parser.parse_args(argv)

    fn = jobs()[args.job]
    given = {name: getattr(args, name) for name in OPTIONS if getattr(args, name)}
    for name in given:
        if name not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    spark = SparkSession.builder.appName(f"costlens-{args.job}").getOrCreate()
    fn(spark, args.tables_dir, **given).write.mode("errorifexists").parquet(args.out)
    return args.out


if __name__ == "__main__":
    main()
