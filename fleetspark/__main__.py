"""Command line: ``spark-submit -m fleetspark <command> --data DIR ...`` (or ``python -m fleetspark``).

Commands:
  enrich-day   enrich one service day into the segment store
  backfill     enrich every service day present
  analyse-day  enrich if needed, analyse and publish one day into the keyed store
  scheduled    as analyse-day for the previous local day of a trigger time (default: now)
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from fleetspark.plans import inputs, jobs
from fleetspark.session import build_session
from fleetspark.sources.segments import SegmentStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetspark")
    parser.add_argument("command", choices=["enrich-day", "backfill", "analyse-day", "scheduled"])
    parser.add_argument("--data", required=True, help="folder holding the ping, weather and cell tables")
    parser.add_argument("--out", required=True, help="shared folder for segments and the keyed store")
    parser.add_argument("--day", help="service day, yyyy-mm-dd")
    parser.add_argument("--avro", help="enrich-day: folder with the day's Avro poll files, instead of the ping tables")
    parser.add_argument("--station", default=inputs.MAIN_STATION)
    parser.add_argument("--trigger", help="trigger instant in ISO form, UTC unless it carries an offset")
    parser.add_argument("--zone", default=jobs.DEFAULT_ZONE)
    args = parser.parse_args(argv)
    if args.avro and not (args.command == "enrich-day" and args.day):
        parser.error("--avro goes with enrich-day and --day")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    spark = build_session()
    if args.command == "enrich-day":
        day = inputs.resolve_day(spark, args.data, args.day)
        jobs.enrich_day_write(spark, args.data, day, SegmentStore(spark, f"{args.out}/segments",
                                                                  f"{args.out}/segments-backup"), args.avro)
    elif args.command == "backfill":
        jobs.enrich_backfill_write(spark, args.data, SegmentStore(spark, f"{args.out}/segments"))
    elif args.command == "analyse-day":
        day = inputs.resolve_day(spark, args.data, args.day)
        run = jobs.DayRun(spark, args.data, args.out)
        run.ensure_segments(day)
        _, pub = run.analyse(day, args.station, analysed_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        logging.info("published %s: %s", pub.day_key, ", ".join(pub.published) or "nothing new")
    else:
        trigger = dt.datetime.fromisoformat(args.trigger) if args.trigger else dt.datetime.now(dt.timezone.utc)
        jobs.scheduled_previous_day_run(spark, args.data, trigger=trigger, zone=args.zone,
                                        station=args.station, work=args.out)


if __name__ == "__main__":
    main()
