"""Command-line entry point: ``python -m dockflow.cli <command> ...``.

Commands
  station-activity   trip export CSVs + station JSON -> station activity Parquet by day
  hourly-weather     weather and rain report files -> hourly weather Parquet by month
  directional-flows  trip export CSVs -> directional flows Parquet
  query              run a named query over a folder of Parquet tables and write it
"""

from __future__ import annotations

import argparse
import importlib

from dockflow.session import get_session

QUERY_MODULES = ("trip_tables", "trip_analysis", "quality_checks", "weather_tables",
                 "weather_analysis", "demand_analysis", "network_models", "activity_store")


def _find_query(name: str):
    for module in QUERY_MODULES:
        mod = importlib.import_module(f"dockflow.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dockflow")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("station-activity")
    p.add_argument("--trips", required=True, help="glob of trip export CSV files")
    p.add_argument("--stations", required=True, help="station list (JSON)")
    p.add_argument("--output", required=True)
    p.add_argument("--mode", choices=["append", "overwrite"], default="append")

    p = sub.add_parser("hourly-weather")
    p.add_argument("--weather", required=True, help="glob of weather report files")
    p.add_argument("--rain", required=True, help="glob of rain report files")
    p.add_argument("--output", required=True)
    p.add_argument("--site", default="708")
    p.add_argument("--domain", default="SREW")
    p.add_argument("--mode", choices=["append", "overwrite"], default="append")

    p = sub.add_parser("directional-flows")
    p.add_argument("--trips", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("query")
    p.add_argument("name", help="query name, for example station_daily_totals")
    p.add_argument("--tables", required=True, help="folder with <table>.parquet inputs")
    p.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = get_session(f"dockflow-{args.command}")
    if args.command == "station-activity":
        from dockflow.plans.activity_store import station_activity_job
        station_activity_job(spark, args.trips, args.stations, args.output, args.mode)
    elif args.command == "hourly-weather":
        from dockflow.plans.weather_store import hourly_weather_job
        hourly_weather_job(spark, args.weather, args.rain, args.output, args.site, args.domain,
                           args.mode)
    elif args.command == "directional-flows":
        from dockflow.plans.trip_tables import directional_flows_job
        directional_flows_job(spark, args.trips, args.output)
    else:
        _find_query(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
