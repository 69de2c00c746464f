"""Command line: run the daily refresh, or list the tables of a warehouse.

    python -m airshed refresh RAW_FOLDER WAREHOUSE_FOLDER RUN_ID
    python -m airshed tables WAREHOUSE_FOLDER
    python -m airshed follow RAW_FOLDER WAREHOUSE_FOLDER LANDING_FOLDER CHECKPOINT_FOLDER
    python -m airshed fetch WAREHOUSE_FOLDER BASE_URL LANDING_FOLDER
    python -m airshed import-tabs EXPORT_FOLDER RAW_FOLDER

``refresh`` is what a scheduler calls once a day; starting it again with
the same run id after a failure resumes where it stopped. ``follow`` keeps
readings, stations and reporting views current between those runs, until it is
stopped; started again, it goes on from its checkpoint. ``fetch`` asks the station service for every station of the warehouse, and ``import-tabs`` loads
exported spreadsheet tabs into the raw tables.
"""

from __future__ import annotations

import argparse

from airshed.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="airshed")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run the daily refresh of a warehouse")
    refresh.add_argument("raw", help="folder holding the raw tables")
    refresh.add_argument("warehouse", help="warehouse folder")
    refresh.add_argument("run_id", help="name of this run, e.g. the run date")
    tables = sub.add_parser("tables", help="list a warehouse's tables and row counts")
    tables.add_argument("warehouse", help="warehouse folder")
    follow = sub.add_parser("follow", help="merge answers into a warehouse as they land")
    follow.add_argument("raw", help="folder holding the raw tables, for a warehouse without tables")
    follow.add_argument("warehouse", help="warehouse folder")
    follow.add_argument("landing", help="folder that answers land in")
    follow.add_argument("checkpoint", help="folder that keeps the stream's progress")
    follow.add_argument("--once", action="store_true", help="stop after all that has landed so far")
    fetch = sub.add_parser("fetch", help="ask the station service for every known station")
    fetch.add_argument("warehouse", help="warehouse folder holding the stations")
    fetch.add_argument("base_url", help="address that a station id is appended to")
    fetch.add_argument("landing", help="folder that answers are appended to")
    fetch.add_argument("--slots", type=int, default=32, help="requests at a time")
    tabs = sub.add_parser("import-tabs", help="load exported tabs into the raw tables")
    tabs.add_argument("exports", help="folder of exported tabs, TAB.csv each")
    tabs.add_argument("raw", help="folder of the raw tables")
    args = parser.parse_args(argv)

    from airshed.jobs.inputs import Inputs
    from airshed.jobs.live import follow_answers, write_start_tables
    from airshed.jobs.tabs import import_tabs
    from airshed.jobs.warehouse import refresh_warehouse
    from airshed.sources.fetch import HttpTransport, fetch_snapshots, land
    from airshed.storage.warehouse import Warehouse
    from airshed.streaming.landed import read_landed

    spark = build_session("airshed-" + args.command)
    if args.command == "fetch":
        stations = Warehouse(spark, args.warehouse).read("stations").selectExpr("station_code AS requested_id")
        land(fetch_snapshots(stations, HttpTransport(args.base_url), args.slots), args.landing)
        return
    if args.command == "follow":
        wh = Warehouse(spark, args.warehouse)
        write_start_tables(wh, Inputs(spark, args.raw), "follow")
        follow_answers(wh, read_landed(spark, args.landing), args.checkpoint, args.once).awaitTermination()
        return
    if args.command == "import-tabs":
        import_tabs(spark, args.exports, args.raw)
        return
    if args.command == "refresh":
        wh = refresh_warehouse(spark, args.raw, args.warehouse, args.run_id)
    else:
        wh = Warehouse(spark, args.warehouse)
    for name in wh.tables():
        commit = wh.current(name)
        print(f"{name}\tseq={commit.seq}\trun={commit.run_id}\trows={wh.read(name).count()}")


if __name__ == "__main__":
    main()
