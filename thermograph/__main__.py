"""Command line: run the summary job or one report, ingest CSV files, merge readings.

    spark-submit --py-files thermograph.zip thermograph/__main__.py summary \\
        --city /landing/city --country /landing/country \\
        --url jdbc:postgresql://db/climate --driver org.postgresql.Driver \\
        [--mode overwrite] [--on-error reject --quarantine /quarantine]

    python -m thermograph report cities_year --data /data/climate --out /out/cities_year

    python -m thermograph ingest city --landing /landing/city --out /out/readings --quarantine /out/rejects

    python -m thermograph current --readings /data/city_readings.parquet --table /out/current --until 2024-06-01

Database credentials come from the environment variables THERMOGRAPH_DB_USER
and THERMOGRAPH_DB_PASSWORD, never from the command line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    """The active session, or one built from spark-submit's settings."""
    return SparkSession.getActiveSession() or SparkSession.builder.appName("thermograph").getOrCreate()


def _summary(args) -> None:
    from thermograph.plans.landing_jobs import run_summary_job

    props = {"driver": args.driver}
    if os.environ.get("THERMOGRAPH_DB_USER"):
        props["user"] = os.environ["THERMOGRAPH_DB_USER"]
    if os.environ.get("THERMOGRAPH_DB_PASSWORD"):
        props["password"] = os.environ["THERMOGRAPH_DB_PASSWORD"]
    run_summary_job(
        _session(),
        args.city,
        args.country,
        url=args.url,
        properties=props,
        mode=args.mode,
        on_error=args.on_error,
        quarantine=args.quarantine,
    )


def _report(args) -> None:
    from thermograph.plans.views import JOBS, REPORTS

    jobs = REPORTS | JOBS
    if args.name not in jobs:
        raise SystemExit(f"unknown report {args.name!r}; known: {', '.join(sorted(jobs))}")
    job = jobs[args.name]
    job(_session(), args.data).write.mode(args.write_mode).parquet(args.out)


def _ingest(args) -> None:
    from thermograph.plans.landing_jobs import write_ingest
    from thermograph.schemas import CITY_LAYOUT, COUNTRY_LAYOUT
    from thermograph.sources import read_landing_lines

    layout = CITY_LAYOUT if args.kind == "city" else COUNTRY_LAYOUT
    lines = read_landing_lines(_session(), args.landing)
    write_ingest(lines, layout, args.out, args.quarantine, args.write_mode)


def _current(args) -> None:
    from thermograph.plans.current import CurrentReadings, merge_in_load_batches

    until = dt.datetime.fromisoformat(args.until)
    if until.tzinfo is None:
        until = until.replace(tzinfo=dt.timezone.utc)
    session = _session()
    readings = session.read.parquet(args.readings)
    merge_in_load_batches(CurrentReadings(session, args.table), readings, [until])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="thermograph", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    s = sub.add_parser("summary", help="CSV landing folders to the six database tables")
    s.add_argument("--city", required=True, help="landing folder of city CSV files")
    s.add_argument("--country", required=True, help="landing folder of country CSV files")
    s.add_argument("--url", required=True, help="JDBC URL of the database")
    s.add_argument("--driver", required=True, help="JDBC driver class")
    s.add_argument("--mode", choices=("append", "overwrite"), default="append")
    s.add_argument("--on-error", choices=("fail", "reject"), default="fail")
    s.add_argument("--quarantine", help="folder for rejected lines (with --on-error reject)")
    s.set_defaults(func=_summary)

    r = sub.add_parser("report", help="write one report over a data folder as Parquet")
    r.add_argument("name", help="report name, e.g. cities_year or city_year_anomaly")
    r.add_argument("--data", required=True, help="folder of the input tables")
    r.add_argument("--out", required=True, help="output folder")
    r.add_argument("--write-mode", choices=("errorifexists", "append"), default="errorifexists")
    r.set_defaults(func=_report)

    i = sub.add_parser("ingest", help="CSV landing folder to typed readings and a quarantine of rejected lines")
    i.add_argument("kind", choices=("city", "country"))
    i.add_argument("--landing", required=True, help="landing folder of CSV files")
    i.add_argument("--out", required=True, help="output folder of the readings")
    i.add_argument("--quarantine", required=True, help="output folder of the rejected lines")
    i.add_argument("--write-mode", choices=("errorifexists", "append"), default="errorifexists")
    i.set_defaults(func=_ingest)

    c = sub.add_parser("current", help="merge newly loaded city readings into the current-readings table")
    c.add_argument("--readings", required=True, help="Parquet readings with loaded_at")
    c.add_argument("--table", required=True, help="folder of the current-readings table")
    c.add_argument("--until", required=True, help="merge what was loaded since the last merge and before this time (UTC)")
    c.set_defaults(func=_current)

    args = parser.parse_args(argv)
    args.func(args)


if __name__ == "__main__":
    main(sys.argv[1:])
