"""Run one job from the command line (or through spark-submit).

    python -m touchline player_season_by_competition /data/football --output /data/out/player_season
    spark-submit --py-files touchline.zip touchline/__main__.py export_all_competitions /data/football

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (overwriting). Spark settings come from the environment
(spark-submit flags or spark-defaults).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import loading, profiles, provider_tables, publishing, ranking, refresh, season, teams

JOB_MODULES = (season, teams, loading, ranking, publishing, refresh, profiles, provider_tables)


def _is_job(value) -> bool:
    if not inspect.isfunction(value):
        return False
    params = inspect.signature(value).parameters
    optional = all(p.default is not p.empty for p in list(params.values())[2:])
    return list(params)[:2] == ["spark", "tables_dir"] and optional and inspect.signature(value).return_annotation in ("DataFrame", DataFrame)


def jobs() -> dict:
    """Every job of the plans modules (functions of spark and a tables folder
    that return a DataFrame), by name."""
    found = {}
    for module in JOB_MODULES:
        for name, value in vars(module).items():
            if not name.startswith("_") and getattr(value, "__module__", "") == module.__name__ and _is_job(value):
                found[name] = value
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="touchline", description="Run a touchline job over a tables folder.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding match_events.parquet, fixtures.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"touchline-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
