"""Command line: ``python -m reelstream <command> ...`` (or via spark-submit).

Commands
    load-catalogue  INPUT STORE        movies and links files -> keyed tables
    load-activity   INPUT STORE        ratings and tags files -> keyed tables
    backfill        INPUT TOPIC_PATH   history -> activity event topic (file topic)
    train           INPUT MODEL_PATH   split, fit ALS, save the model, print metrics
    score-stream    INPUT MODEL_PATH TOPIC_IN TOPIC_OUT WORK
                                       run the live scoring stream until stopped
    archive         TOPIC_IN ARCHIVE WORK  run the daily prediction archive until stopped
    stream-to-tables    TOPIC_IN STORE WORK   upsert live ratings and tags into keyed tables until stopped
    latest-predictions  TOPIC_IN TABLE WORK   keep the latest prediction per user and movie until stopped
    recommend       MODEL_PATH INPUT OUTPUT   titled lists from a trained model, for --user ids or for all users
    run             QUERY INPUT OUTPUT write one named query of the catalogue to Parquet

INPUT folders hold ``<name>.parquet`` (or ``<name>.csv`` with ``--format csv``).
Topics are folders. With ``--topic-format kafka`` they are Kafka topic names, and each
``--topic-option NAME=VALUE`` goes to Spark's Kafka source and sink.
"""

from __future__ import annotations

import argparse
import os

from reelstream import catalog
from reelstream.session import build_session
from reelstream.sources.topics import Topic


def topic_of(name: str, place: str, fmt: str, options: list[str]) -> Topic:
    """The topic that a command line names: a folder, or a Kafka topic with its options."""
    if fmt == "kafka":
        return Topic(place, fmt="kafka", options=dict(o.split("=", 1) for o in options))
    return Topic(name, place)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="reelstream")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--overwrite", action="store_true")
    p.add_argument("--topic-format", default="parquet", choices=["parquet", "kafka"])
    p.add_argument("--topic-option", action="append", default=[], metavar="NAME=VALUE")
    sub = p.add_subparsers(dest="cmd", required=True)
    for name, args in [("load-catalogue", ["input", "store"]), ("load-activity", ["input", "store"]),
                       ("backfill", ["input", "topic"]), ("train", ["input", "model"]),
                       ("score-stream", ["input", "model", "topic_in", "topic_out", "work"]),
                       ("archive", ["topic_in", "archive", "work"]),
                       ("stream-to-tables", ["topic_in", "store", "work"]), ("latest-predictions", ["topic_in", "table", "work"]),
                       ("recommend", ["model", "input", "output"]), ("run", ["query", "input", "output"])]:
        sp = sub.add_parser(name)
        for a in args:
            sp.add_argument(a)
    sp = sub.choices["score-stream"]
    sp.add_argument("--max-per-trigger", type=int, default=20)
    sp.add_argument("--trigger", default="5 seconds")
    for name in ("archive", "stream-to-tables", "latest-predictions"):
        sub.choices[name].add_argument("--trigger", default="5 seconds")
    sub.choices["recommend"].add_argument("--user", type=int, action="append")
    a = p.parse_args(argv)
    spark = build_session()
    mode = "overwrite" if a.overwrite else "errorifexists"

    def topic(name: str, place: str) -> Topic:
        return topic_of(name, place, a.topic_format, a.topic_option)

    if a.cmd == "load-catalogue":
        from reelstream.plans.ingest import run_load_catalogue
        run_load_catalogue(spark, a.input, a.store, a.format)
    elif a.cmd == "load-activity":
        from reelstream.plans.ingest import run_load_activity
        run_load_activity(spark, a.input, a.store, a.format)
    elif a.cmd == "backfill":
        from reelstream.plans.events import run_backfill_event_log
        run_backfill_event_log(spark, a.input, topic("activity", a.topic), a.format)
    elif a.cmd == "train":
        from reelstream.plans.ingest import keyed_ratings
        from reelstream.plans.model import run_train_and_evaluate
        from reelstream.sources.files import read_input
        res = run_train_and_evaluate(keyed_ratings(read_input(spark, a.input, "ratings", a.format)), a.model,
                                     overwrite=a.overwrite)
        res.metrics.show(truncate=False)
        print(f"excluded rows with ids of 2^31 or more: {res.excluded_rows}")
    elif a.cmd == "score-stream":
        from reelstream.plans.ingest import catalogue
        from reelstream.plans.selection import any_model
        from reelstream.sources.files import read_input
        from reelstream.streaming.score import start_score_stream
        model = any_model(spark, a.model)
        movies = catalogue(read_input(spark, a.input, "movies", a.format))
        qs = start_score_stream(spark, topic("activity", a.topic_in), topic("predictions", a.topic_out), model, movies,
                                os.path.join(a.work, "quarantine"), os.path.join(a.work, "checkpoints"),
                                trigger={"processingTime": a.trigger}, max_per_trigger=a.max_per_trigger)
        for q in qs:
            q.awaitTermination()
    elif a.cmd == "archive":
        from reelstream.streaming.archive import start_archive
        qs = start_archive(spark, topic("predictions", a.topic_in), a.archive, os.path.join(a.work, "quarantine"),
                           os.path.join(a.work, "checkpoints"), trigger={"processingTime": a.trigger})
        for q in qs:
            q.awaitTermination()
    elif a.cmd == "stream-to-tables":
        from reelstream.streaming.tables import start_stream_to_tables
        start_stream_to_tables(spark, topic("activity", a.topic_in), a.store, os.path.join(a.work, "checkpoints", "tables"),
                               {"processingTime": a.trigger}).awaitTermination()
    elif a.cmd == "latest-predictions":
        from reelstream.streaming.tables import start_latest_predictions
        start_latest_predictions(spark, topic("predictions", a.topic_in), a.table, os.path.join(a.work, "checkpoints", "latest"),
                                 {"processingTime": a.trigger}).awaitTermination()
    elif a.cmd == "recommend":
        from reelstream.plans.ingest import catalogue
        from reelstream.plans.selection import any_model
        from reelstream.plans.serving import titled_lists
        from reelstream.sources.files import read_input
        users = spark.createDataFrame([(u,) for u in a.user], "user_id bigint") if a.user else None
        titled_lists(any_model(spark, a.model), catalogue(read_input(spark, a.input, "movies", a.format)),
                     users).write.mode(mode).parquet(a.output)
    elif a.cmd == "run":
        catalog.QUERIES[a.query](spark, a.input).write.mode(mode).parquet(a.output)


if __name__ == "__main__":
    main()
