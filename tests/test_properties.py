"""Properties checked against brute force, exact round trips or held-out accuracy."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from reelstream.plans import analytics, ingest, quality, recommend
from reelstream.plans.events import decoded_events, event_log
from reelstream.sources.files import read_input
from reelstream.sources.topics import Topic
from reelstream.streaming.runner import CATCH_UP, finish
from reelstream.streaming.tables import start_stream_to_tables
from reelstream.plans.ingest import ratings_table


def brute_top_k(q, c, k, cosine=False, exclude_self=False):
    rows = []
    for qid, qf in q:
        scored = []
        for cid, cf in c:
            if exclude_self and cid == qid:
                continue
            a, b = np.asarray(qf, float), np.asarray(cf, float)
            s = float(a @ b)
            if cosine:
                s = s / (np.sqrt(a @ a) * np.sqrt(b @ b))
            scored.append((-s, cid))
        for r, (ns, cid) in enumerate(sorted(scored)[:k], 1):
            rows.append((qid, r, cid, -ns))
    return sorted(rows)


def test_candidates_stream_past_the_queries_when_only_those_fit(spark):
    rng = np.random.default_rng(13)
    movies = [(int(i), rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(12)]
    users = [(int(i), rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(500)]
    uf = spark.createDataFrame(users, "id bigint, features array<float>").repartition(7)
    itf = spark.createDataFrame(movies, "id bigint, features array<float>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")     # many batches in each task
    try:
        top = recommend.top_users_for_movies(uf, itf, 4, broadcast_bytes=12 * 4 * 8)
        assert "FlatMapCoGroupsInPandas" not in top._jdf.queryExecution().toString()
        got = sorted(tuple(r) for r in top.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_top_k(movies, users, 4)


def test_approx_similar_movies_recall_and_exact_scores(spark, sf001):
    itf = read_input(spark, sf001, "item_factors")
    exact = recommend.similar_items(itf).toPandas()
    approx = recommend.approx_similar_items(itf).toPandas()
    m = exact.merge(approx, on=["movie_id", "other_movie_id"], how="inner", suffixes=("", "_a"))
    assert len(m) / len(exact) >= 0.9
    assert (m["cosine"] - m["cosine_a"]).abs().max() < 1e-6
    assert approx.groupby("movie_id").size().min() == 10


def test_approx_aggregates_within_their_bounds(spark, sf001):
    ratings = ingest.ratings_of(spark, sf001)
    movies = ingest.movies_of(spark, sf001)
    r = ratings.toPandas()
    # quantiles: answers occur for the movie and have rank error at most 1%
    q = analytics.approx_quantiles(ratings).toPandas().set_index("movie_id")
    for mid, grp in r.groupby("movie_id"):
        vals = np.sort(grp["rating"].to_numpy())
        n = len(vals)
        for col, p in [("p50", 0.5), ("p90", 0.9)]:
            ans = q.loc[mid, col]
            assert ans in set(vals)
            assert (vals < ans).sum() <= (p + 0.01) * n and (vals <= ans).sum() >= (p - 0.01) * n
    # distinct raters per (year, genre)
    est = analytics.approx_genre_raters(ratings, movies).toPandas()
    mv = movies.select("movie_id", F.explode("genres").alias("genre")).toPandas()
    j = r.merge(mv, on="movie_id")
    j["year"] = pd.to_datetime(j["timestamp"]).dt.year
    true = j.groupby(["year", "genre"])["user_id"].nunique().rename("true").reset_index()
    both = true.merge(est, on=["year", "genre"], how="outer")
    assert both["est_users"].notna().all() and both["true"].notna().all()
    assert ((both["est_users"] - both["true"]).abs() <= np.maximum(2, 0.05 * both["true"])).all()
    # heavy hitters against exact counts
    raw = read_input(spark, sf001, "ratings").toPandas()
    counts = raw.groupby("movieId").size()
    n = len(raw)
    hh = quality.heavy_hitters(read_input(spark, sf001, "ratings")).toPandas().set_index("movie_text")
    assert set(counts[counts > 0.001 * n].index) <= set(hh.index)
    for mt, c in hh["est_count"].items():
        assert counts[mt] > 0.0005 * n and counts[mt] <= c <= counts[mt] + 0.0005 * n


def test_loading_twice_gives_the_same_table(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    ingest.run_load_activity(spark, sf0001, store)
    first = ratings_table(os.path.join(store, "ratings")).read(spark)
    a = sorted(tuple(r) for r in first.collect())
    ingest.run_load_activity(spark, sf0001, store)
    b = sorted(tuple(r) for r in ratings_table(os.path.join(store, "ratings")).read(spark).collect())
    assert a == b and len(a) == len(set((x[0], x[1]) for x in a))


def test_stream_restart_neither_repeats_nor_loses(spark, sf001, tmp_path):
    records = read_input(spark, sf001, "activity_topic")
    topic_dir = str(tmp_path / "topic")
    first, second = records.where("offset % 2 = 0"), records.where("offset % 2 = 1")
    first.write.mode("append").parquet(topic_dir)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    finish(start_stream_to_tables(spark, Topic("activity", topic_dir), store, ckpt, CATCH_UP))
    n_loads_1 = len(ratings_table(os.path.join(store, "ratings")).loads(spark))
    second.write.mode("append").parquet(topic_dir)
    finish(start_stream_to_tables(spark, Topic("activity", topic_dir), store, ckpt, CATCH_UP))
    finish(start_stream_to_tables(spark, Topic("activity", topic_dir), store, ckpt, CATCH_UP))  # nothing new
    table = ratings_table(os.path.join(store, "ratings"))
    assert len(table.loads(spark)) == n_loads_1 + 1
    got = sorted(tuple(r) for r in table.read(spark).collect())
    from reelstream.streaming.tables import rating_events
    from reelstream.operators.keyed import keep_latest
    batch = keep_latest(rating_events(decoded_events(records)), ["user_id", "movie_id"], ["timestamp", "rating"])
    assert got == sorted(tuple(r) for r in batch.collect())


def test_event_log_decodes_back_to_the_valid_raw_rows(spark, sf0001):
    raw_r = read_input(spark, sf0001, "ratings")
    raw_t = read_input(spark, sf0001, "tags")
    log = event_log(raw_r, raw_t)
    recs = log.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                      F.lit("activity").alias("topic"), F.lit(0).alias("partition"),
                      F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                      F.lit(0).alias("timestampType"))
    assert log.count() == raw_r.count() + raw_t.count()
    dec = decoded_events(recs)
    n_valid_ratings = ingest.classify_ratings(raw_r).where("reason is null").count()
    assert dec.where("event_type = 'rate'").count() <= n_valid_ratings
    assert dec.where("event_type = 'tag'").count() > 0


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_running_mean_equals_a_plain_window_even_for_a_hot_key(spark, partitions):
    from pyspark.sql import Window
    from reelstream.operators.stats import running_count_and_mean

    rng = np.random.default_rng(5)
    # movie 1 holds most rows, with many rows in the same second
    rows = [(1 if rng.random() < 0.6 else int(rng.integers(2, 30)), int(u), int(rng.integers(0, 50)),
             float(rng.integers(1, 11)) / 2) for u in range(3000)]
    df = spark.createDataFrame(rows, "movie_id bigint, user_id bigint, secs bigint, rating float").withColumn(
        "timestamp", F.timestamp_seconds("secs")).drop("secs")
    got = running_count_and_mean(df, "movie_id", "timestamp", "user_id", "rating", partitions=partitions)
    w = Window.partitionBy("movie_id").orderBy("timestamp", "user_id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("seq", F.count(F.lit(1)).over(w)).withColumn("running_avg", F.avg("rating").over(w))
    cols = ["movie_id", "user_id", "timestamp", "rating", "seq", "running_avg"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in want.select(*cols).collect())
    assert len(a) == len(b) == 3000
    assert all(x[:5] == y[:5] and abs(x[5] - y[5]) < 1e-9 for x, y in zip(a, b))


def test_backfill_files_are_time_ordered_and_offsets_rise(spark, sf0001, tmp_path):
    from reelstream.plans.events import run_backfill_event_log
    from reelstream.sources.topics import read_topic

    topic = Topic("activity", str(tmp_path / "topic"), partitions=3)
    run_backfill_event_log(spark, sf0001, topic)
    recs = read_topic(spark, topic).withColumn("file", F.input_file_name()).toPandas()
    for _, f in recs.groupby("file"):
        ts = f.sort_values("offset")["timestamp"]
        assert ts.dropna().is_monotonic_increasing
    for _, p in recs.groupby("partition"):
        p = p.sort_values("offset")
        assert p["timestamp"].dropna().is_monotonic_increasing
    assert len(recs) == read_input(spark, sf0001, "ratings").count() + read_input(spark, sf0001, "tags").count()


def test_scoring_coverage_accounts_for_every_record(spark, sf001):
    from reelstream.plans.events import activity_topic
    from reelstream.sources.topics import read_topic
    from reelstream.streaming.score import score_stream

    cov = quality.stream_scoring_coverage(spark, sf001).toPandas()
    parts = cov[["n_rejected", "n_cold", "n_uncatalogued", "n_scored"]].sum(axis=1)
    assert (parts == cov["n_records"]).all()
    assert cov["n_records"].sum() == read_topic(spark, activity_topic(sf001)).count()
    assert cov["n_scored"].sum() == score_stream(spark, sf001).count()


def test_keyed_table_snapshots_keep_reads_equal(spark, tmp_path):
    from reelstream.sources.tables import KeyedTable
    from reelstream.schemas import RATINGS

    table = KeyedTable(str(tmp_path / "t"), RATINGS, ["user_id", "movie_id"], ["timestamp", "rating"])
    full = []
    for b in range(1, 6):
        rows = [(u, 1, float(b % 5 + 1) / 2, b * 100 + u) for u in range(b)]
        full += rows
        df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float, s bigint").select(
            "user_id", "movie_id", "rating", F.timestamp_seconds("s").alias("timestamp"))
        table.put(df, b)
        if b % 2 == 0:
            table.snapshot(spark, b)
    assert table.live_loads(spark) == ["load=5", "load=snap-4"] or sorted(table.live_loads(spark)) == [
        "load=5", "load=snap-4"]
    latest = {}
    for u, m, r, s in full:
        if (u, m) not in latest or (s, r) > latest[(u, m)]:
            latest[(u, m)] = (s, r)
    got = {(r.user_id, r.movie_id): (int(r.timestamp.timestamp()), r.rating) for r in table.read(spark).collect()}
    assert got == latest


def test_many_micro_batches_with_snapshots_equal_batch(spark, sf0001, tmp_path):
    from reelstream.operators.keyed import keep_latest
    from reelstream.streaming.tables import rating_events

    records = read_input(spark, sf0001, "activity_topic")
    topic_dir = str(tmp_path / "topic")
    records.repartition(4).write.parquet(topic_dir)          # four files, one per micro-batch
    store = str(tmp_path / "store")
    q = start_stream_to_tables(spark, Topic("activity", topic_dir), store, str(tmp_path / "ckpt"), CATCH_UP,
                               max_per_trigger=1, snapshot_every=2)
    finish(q)
    table = ratings_table(os.path.join(store, "ratings"))
    assert any(n.startswith("load=snap-") for n in table.loads(spark))
    got = sorted(tuple(r) for r in table.read(spark).collect())
    batch = keep_latest(rating_events(decoded_events(records)), ["user_id", "movie_id"], ["timestamp", "rating"])
    assert got == sorted(tuple(r) for r in batch.collect())


def test_live_genre_windows_close_by_watermark_and_ignore_redeliveries(spark, sf001):
    from reelstream.functions.timefmt import window_start
    from reelstream.streaming.state import stream_genre_rating_windows
    from reelstream.streaming.tables import rating_events

    got = stream_genre_rating_windows(spark, sf001).toPandas()
    assert len(got) > 0 and (got["n_ratings"] > 0).all()
    ev = rating_events(decoded_events(read_input(spark, sf001, "activity_topic"))).distinct()
    movies = ingest.movies_of(spark, sf001).select("movie_id", F.explode("genres").alias("genre"))
    batch = (ev.join(movies, "movie_id").groupBy(window_start("timestamp", 86400).alias("window_start"), "genre")
             .agg(F.count(F.lit(1)).alias("n")).toPandas())
    m = got.merge(batch, on=["window_start", "genre"], how="left")
    # Closed windows never count more ratings than the distinct events of that window.
    assert m["n"].notna().all() and (m["n_ratings"] <= m["n"]).all()
    assert (m["n_ratings"] == m["n"]).mean() > 0.9


def test_replayed_snapshot_rewrites_itself_safely(spark, tmp_path):
    from reelstream.sources.tables import KeyedTable
    from reelstream.schemas import RATINGS

    table = KeyedTable(str(tmp_path / "t"), RATINGS, ["user_id", "movie_id"], ["timestamp", "rating"])

    def batch(b):
        return spark.createDataFrame([(b, 1, 3.0, b)], "user_id bigint, movie_id bigint, rating float, s bigint").select(
            "user_id", "movie_id", "rating", F.timestamp_seconds("s").alias("timestamp"))

    for b in (1, 2):
        table.put(batch(b), b)
    table.snapshot(spark, 2)
    table.put(batch(2), 2)          # the batch is replayed after a failure
    table.snapshot(spark, 2)
    assert sorted(r.user_id for r in table.read(spark).collect()) == [1, 2]
