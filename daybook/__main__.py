"""Command line: run a job over a data folder.

    python -m daybook list
    python -m daybook [--local [CORES]] report --data DIR --as-of 2024-03-04 [--reports feed_report app_report]
    python -m daybook run feed_kpis --data DIR [--as-of 2024-03-04] [--show 20] [--out PATH]
    python -m daybook stream feed_daily --landing DIR --out DIR --checkpoint DIR [--once]

``report`` is what a scheduler calls each morning: it builds and publishes the
named daily reports for the given run date (never the machine clock) and exits
non-zero if any report fails, having published none of them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from daybook.plans import bundle, jobs


def catalogue() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and name not in ("report_table_dir", "mark_sent")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    }


STREAM_JOBS = {
    "feed_ingest", "message_ingest", "feed_daily", "message_daily",
    "cross_service", "first_touch", "dedup", "hourly_views", "visits",
}


def start_stream(spark, args):
    """Start one stream job; returns the query to wait on."""
    from daybook.streaming import audience, daily, dedup, first_touch, hourly, ingest, visits

    once = args.once
    if args.job in ("feed_ingest", "message_ingest"):
        kind = "feed" if args.job == "feed_ingest" else "messenger"
        queries = ingest.start_ingest(spark, kind, args.landing, f"{args.out}/valid",
                                      f"{args.out}/quarantine", args.checkpoint, once)
        return queries
    if args.job in ("feed_daily", "message_daily"):
        kind = "feed" if args.job == "feed_daily" else "messenger"
        return daily.start_daily_metrics(spark, kind, args.landing, args.out, args.checkpoint, once)
    if args.job == "cross_service":
        return audience.start_cross_service(spark, args.landing, args.messages_landing, args.out,
                                            args.checkpoint, once)
    if args.job == "visits":
        return visits.start_visits(spark, args.landing, args.messages_landing, args.out, args.checkpoint,
                                   available_now=once)
    if args.job == "first_touch":
        return first_touch.start_first_touch(spark, args.landing, args.out, args.checkpoint, once)
    if args.job == "dedup":
        return dedup.start_dedup(spark, args.landing, args.out, args.checkpoint, available_now=once)
    return hourly.start_hourly_views(spark, args.landing, args.out, args.checkpoint, available_now=once)


def watch(spark, queries: list) -> None:
    """Wait until all queries have ended; if one fails, stop the others and raise its error."""
    while running := [q for q in queries if q.isActive]:
        spark.streams.awaitAnyTermination()
        spark.streams.resetTerminated()
        if any(q.exception() for q in queries):
            for q in running:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daybook")
    parser.add_argument("--local", nargs="?", const="*", metavar="CORES", help="run on this machine instead of the submitted master")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    rep = sub.add_parser("report", help="build and publish the daily reports for a run date")
    rep.add_argument("--data", required=True)
    rep.add_argument("--as-of", required=True)
    rep.add_argument("--reports", nargs="+", default=list(bundle.BUNDLES))
    run = sub.add_parser("run", help="run one job and show or save its result")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--as-of")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    st = sub.add_parser("stream", help="run a stream job over a folder of arriving log files")
    st.add_argument("job", choices=sorted(STREAM_JOBS))
    st.add_argument("--landing", required=True, help="folder the log files land in (feed for two-log jobs)")
    st.add_argument("--messages-landing", help="messenger landing folder, for cross_service and visits")
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(catalogue()):
            print(name)
        return 0

    from daybook.session import command_session

    spark = command_session(args.local)
    try:
        if args.command == "stream":
            started = start_stream(spark, args)
            watch(spark, list(started) if isinstance(started, (list, tuple)) else [started])
            return 0
        if args.command == "report":
            out = jobs.daily_report_entry(spark, args.data, as_of=args.as_of, reports=args.reports)
            out.select("as_of", "bundle", "seq", "kind").orderBy("bundle", "seq").show(truncate=False)
            return 0
        fn = catalogue()[args.job]
        kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
        df = fn(spark, args.data, **kwargs)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    except Exception as exc:
        print(f"daybook: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
