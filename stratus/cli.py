"""Command line: ``python -m stratus <command> ...``.

Commands
--------
load     batch-load landed payloads (Parquet rows or JSON Lines files) into the
         observation table, rejects into the reject table
stream   continuous load of a landing folder (Parquet payload rows or JSON Lines files)
poll     request every active location once a tick and land the responses
report   run a read-only report over a data folder (print it or write Parquet)
check    run the declared checks of a check table over catalog tables
"""

from __future__ import annotations

import argparse
import json
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stratus")
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="batch-load landed payloads")
    load.add_argument("--input", required=True, help="Parquet payload rows, or a folder of JSON Lines files")
    load.add_argument("--format", choices=["parquet", "jsonl"], default="parquet")
    load.add_argument("--table", required=True, help="observation table, e.g. weather.readings")
    load.add_argument("--rejects", required=True, help="reject table")
    load.add_argument("--keep", choices=["cache", "checkpoint"], default="cache",
                      help="hold the classified batch in the cache or as a checkpoint in the shared folder")

    stream = sub.add_parser("stream", help="continuous load of a landing folder")
    stream.add_argument("--source", required=True, help="landing folder of Parquet payload files or JSON Lines files")
    stream.add_argument("--format", choices=["parquet", "jsonl"], default="parquet")
    stream.add_argument("--table", required=True)
    stream.add_argument("--rejects", required=True)
    stream.add_argument("--outcomes", required=True, help="per-batch outcome count table")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder tied to --table")
    stream.add_argument("--interval", default="1 minute")
    stream.add_argument("--until-caught-up", action="store_true")
    stream.add_argument("--fetched", action="store_true", help="the folder holds responses landed by `poll`")
    stream.add_argument("--max-bytes-per-trigger", type=int, default=None, help="bound on a micro-batch")

    poll = sub.add_parser("poll", help="request every active location each tick and land the responses")
    poll.add_argument("--locations", required=True, help="catalog table or Parquet path of locations")
    poll.add_argument("--landing", required=True, help="folder the responses are landed in")
    poll.add_argument("--checkpoint", required=True)
    poll.add_argument("--base-url", required=True, help="weather service endpoint")
    poll.add_argument("--access-key-env", required=True, help="name of the environment variable holding the key")
    poll.add_argument("--interval", default="1 minute")
    poll.add_argument("--max-concurrency", type=int, default=8)

    report = sub.add_parser("report", help="run a read-only report over a folder of <table>.parquet files")
    report.add_argument("name", help="report name, e.g. load_summary or check_suite")
    report.add_argument("--data", required=True, help="folder holding the tables")
    report.add_argument("--out", default=None, help="write the report as Parquet here instead of printing it")

    check = sub.add_parser("check", help="run declared checks")
    check.add_argument("--specs", required=True, help="Parquet check table")
    check.add_argument("--table", action="append", default=[], help="name=catalog.table, repeatable")

    args = parser.parse_args(argv)

    from stratus.session import build_session

    spark = build_session("stratus-" + args.command)
    if args.command == "load":
        from stratus.plans.jobs import load_json_lines, load_payloads
        from stratus.sources.inputs import read_payloads

        if args.format == "jsonl":
            result = load_json_lines(spark, args.input, args.table, args.rejects, keep=args.keep)
        else:
            result = load_payloads(spark, read_payloads(spark, args.input), args.table, args.rejects, keep=args.keep)
        print(json.dumps({"start_after": result.start_after, "outcomes": result.outcomes}))
    elif args.command == "stream":
        from stratus.streaming.ingest import start_ingest

        query = start_ingest(spark, args.source, args.table, args.rejects, args.outcomes, args.checkpoint,
                             interval=args.interval, until_caught_up=args.until_caught_up, fetched=args.fetched,
                             max_bytes_per_trigger=args.max_bytes_per_trigger, source_format=args.format)
        query.awaitTermination()
    elif args.command == "poll":
        import os

        from stratus.sources.fetch import HttpTransport
        from stratus.streaming.poll import start_poll

        transport = HttpTransport(args.base_url, os.environ[args.access_key_env], retries=2)
        source = args.locations

        def locations():
            if "/" in source or source.endswith(".parquet"):
                return spark.read.parquet(source)
            return spark.table(source)

        query = start_poll(spark, locations, transport, args.landing, args.checkpoint,
                           interval=args.interval, max_concurrency=args.max_concurrency)
        query.awaitTermination()
    elif args.command == "report":
        from stratus.plans import reports

        run = reports.REPORTS.get(args.name)
        if run is None:
            parser.error(f"unknown report {args.name!r}; choose from {', '.join(sorted(reports.REPORTS))}")
        frame = run(spark, args.data)
        if args.out:
            frame.write.mode("errorifexists").parquet(args.out)
        else:
            for row in frame.toLocalIterator():
                print(json.dumps(row.asDict(), default=str))
    elif args.command == "check":
        from stratus.operators.checks import run_checks

        tables = dict(item.split("=", 1) for item in args.table)
        specs = spark.read.parquet(args.specs)
        report = run_checks(specs, {name: spark.table(t) for name, t in tables.items()})
        failed = 0
        for row in report.collect():
            print(json.dumps(row.asDict()))
            failed += 0 if row.passed else 1
        return 1 if failed else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
