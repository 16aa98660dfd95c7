"""Run a job standalone: ``python -m tidemark.cli JOB --input FOLDER --output DIR``.

``--input`` is a folder of raw logs, to which files may be added; ``--output`` is the job's own folder in shared storage.

* Streaming jobs handle what has landed since their last run with the same ``--output``, so they can be run
  again and again, stopped, or left running with ``--follow``: no row is lost or counted twice. Their progress,
  Spark's state and the tables of final results lie in that folder. Each run of a job that doesn't follow also writes the
  result as it stands, open windows and bursts included, to a folder of its own there, ``result-TIME``.
* Jobs named ``...-table`` compute one table over the whole log and write it to ``--output``, a new folder.
* Jobs named ``ingest-...`` append newly landed lines to the table below ``--output``, its rejected lines included.
* ``logs-hourly`` takes a folder of text logs as ``--input`` and keeps an hourly table of them below ``--output``.
* ``publish-behavior``, ``topic-ingest`` and ``logs-hourly`` take the topic's Spark format and options, for
  example ``--topic-format kafka --topic-option kafka.bootstrap.servers=HOST:PORT``.

A job takes only the parameters that its help names; others are an error.
"""

from __future__ import annotations

import argparse
import time

from tidemark.functions.time import duration_s
from tidemark.operators.ingest import ADCLICK, BEHAVIOR, LOGIN
from tidemark.plans import hourly, items, landing, live, marketing, pages, traffic
from tidemark.session import build_session
from tidemark.sources.topic import Topic

#: Each job with the parameters that it takes.
STREAM_JOBS = {
    "hot-items": (live.stream_hot_items, ("size", "slide", "top")),
    "hot-pages": (live.stream_hot_pages, ("size", "slide", "top", "lateness")),
    "page-counts": (live.page_window_counts, ("size", "slide", "lateness")),
    "hot-pages-changelog": (live.hot_pages_changelog, ()),
    "ad-statistics": (live.stream_ad_clicks_by_province, ("size", "slide", "cap")),
    "ad-blacklist": (live.ad_blacklist_table, ("cap",)),
    "login-fail": (live.stream_login_fail_warnings, ("within", "delay")),
    "page-views": (live.stream_page_views, ()),
    "unique-visitors": (live.stream_unique_visitors, ()),
    "marketing": (live.stream_marketing_by_channel, ("size", "slide")),
    "hot-items-changelog": (live.hot_items_changelog, ("size", "slide", "top")),
}
#: Jobs over the whole stored log, in which late rows count in full.
BATCH_JOBS = {
    "hot-items-table": (items.hot_items, ("size", "slide", "top")),
    "hot-items-sql-table": (items.hot_items_sql, ("size", "slide", "top")),
    "page-views-table": (traffic.page_views, ()),
    "unique-visitors-table": (traffic.unique_visitors, ()),
    "marketing-table": (marketing.marketing_by_channel, ("size", "slide")),
}
INGEST_JOBS = {"ingest-behavior": BEHAVIOR, "ingest-ad-clicks": ADCLICK, "ingest-logins": LOGIN}
TOPIC_JOBS = ("publish-behavior", "topic-ingest", "logs-hourly")
PARAMETERS = {"size": str, "slide": str, "top": int, "cap": int, "lateness": int, "within": int, "delay": int}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    jobs = p.add_subparsers(dest="job", required=True)
    for name in (*STREAM_JOBS, *BATCH_JOBS, *INGEST_JOBS, "ingest-access-log", *TOPIC_JOBS):
        job = jobs.add_parser(name)
        job.add_argument("--input", required=True, help="folder of raw logs (or of landed lines)")
        job.add_argument("--output", required=True, help="the job's folder in shared storage")
        job.add_argument("--master", help="Spark master; default: as configured by spark-submit")
        for parameter in (STREAM_JOBS | BATCH_JOBS).get(name, (None, ()))[1]:
            job.add_argument(f"--{parameter}", type=PARAMETERS[parameter])
        if name in STREAM_JOBS:
            job.add_argument("--follow", action="store_true", help="keep running on newly landed files")
            job.add_argument("--every", default="10 seconds", help="how often to look for them")
        if name in TOPIC_JOBS:
            job.add_argument("--topic-format", default="parquet", help="Spark format of the topic")
            job.add_argument("--topic-option", action="append", default=[], metavar="KEY=VALUE", help="option of that format, such as path; may be repeated")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(args.master)
    if args.job in TOPIC_JOBS:
        topic = Topic(args.topic_format, dict(option.split("=", 1) for option in args.topic_option))
        if args.job == "publish-behavior":
            landing.publish_behavior_lines(spark, args.input, topic, f"{args.output}/published")
        elif args.job == "logs-hourly":
            hourly.landed_logs_hourly(spark, args.input, args.output, topic if args.topic_option else None)
        else:
            landing.ingest_topic(spark, topic, args.output)
    elif args.job in INGEST_JOBS:
        landing.ingest_format(spark, args.input, INGEST_JOBS[args.job], args.output)
    elif args.job == "ingest-access-log":
        pages.ingest_access_lines(spark, args.input, args.output)
    else:
        build, names = (STREAM_JOBS | BATCH_JOBS)[args.job]
        chosen = {"n" if name == "top" else name: getattr(args, name) for name in names if getattr(args, name) is not None}
        if args.job in BATCH_JOBS:
            build(spark, args.input, **chosen).write.parquet(args.output)
            return
        while args.follow:
            build(spark, args.input, root=args.output, **chosen)
            time.sleep(duration_s(args.every))
        build(spark, args.input, root=args.output, **chosen).write.parquet(f"{args.output}/result-{time.time_ns()}")


if __name__ == "__main__":
    main()
