"""A file topic read with a limit in records."""

import time

from reelstream.functions.messages import bytes_text
from reelstream.sources.topics import Topic, publish, read_topic, subscribe
from reelstream.streaming.runner import run_batches


def follow(spark, topic, folder, seen, until, limit=20):
    """Run the stream until ``until`` records are in ``seen``, a dict of batch id to keys, or it fails."""
    def keep(batch, batch_id):
        seen[batch_id] = [r.key for r in batch.select(bytes_text("key").alias("key")).collect()]

    query = run_batches(subscribe(spark, topic, limit, f"{folder}/records"), keep, f"{folder}/checkpoint", {"processingTime": "0 seconds"})
    deadline = time.time() + 120
    while sum(map(len, seen.values())) < until and query.exception() is None and time.time() < deadline:
        time.sleep(0.1)
    query.stop()
    assert query.exception() is None


def test_batches_hold_at_most_the_limit_and_restarts_lose_none(spark, tmp_path):
    topic = Topic("activity", str(tmp_path / "topic"))

    def add(first, last, files):
        messages = spark.range(first, last).selectExpr("CAST(id AS string) AS key", "'v' AS value", "timestamp_seconds(id) AS t")
        publish(messages.repartition(files), topic, "t")

    add(0, 130, 3)
    seen = {}
    follow(spark, topic, tmp_path, seen, until=60)
    reached = sum(map(len, seen.values()))
    assert reached < 130
    add(130, 170, 1)
    follow(spark, topic, tmp_path, seen, until=170)
    keys = [int(k) for batch in seen.values() for k in batch]
    assert sorted(keys) == list(range(170))
    assert max(map(len, seen.values())) == 20
    assert {len(b) for i, b in seen.items() if i < max(seen)} == {20}


def test_records_equal_those_of_a_batch_read(spark, sf0001, tmp_path):
    """One file with several columns of its own kind, read whole in a few batches."""
    topic = Topic("predictions", f"{sf0001}/prediction_topic.parquet")
    want = read_topic(spark, topic)
    rows = []
    total = want.count()
    query = run_batches(subscribe(spark, topic, total // 3 + 1, f"{tmp_path}/records"), lambda b, i: rows.extend(b.collect()),
                        f"{tmp_path}/checkpoint", {"processingTime": "0 seconds"})
    query.processAllAvailable()
    query.stop()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, want.collect()), key=repr)
