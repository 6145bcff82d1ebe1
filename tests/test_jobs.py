"""Jobs run the way operators run them: the command line, and streams restarted from checkpoints."""

import os

import pytest
from pyspark.sql import functions as F

from reelstream.__main__ import main
from reelstream.plans.archive import archived_rows
from reelstream.plans.events import activity_topic, prediction_topic
from reelstream.plans.ingest import movies_of, ratings_table
from reelstream.plans.recommend import factors_of
from reelstream.sources.files import read_input
from reelstream.sources.topics import read_topic
from reelstream.streaming.archive import read_archive, start_archive
from reelstream.streaming.runner import CATCH_UP, finish


def test_command_line_loads_and_runs_a_query(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    main(["load-activity", sf0001, store])
    assert ratings_table(os.path.join(store, "ratings")).read(spark).count() > 0
    out = str(tmp_path / "links")
    main(["run", "typed_links", sf0001, out])
    assert spark.read.parquet(out).count() == read_input(spark, sf0001, "links").select("movieId").distinct().count()
    with pytest.raises(Exception):
        main(["run", "typed_links", sf0001, out])          # refuses to overwrite without --overwrite
    main(["--overwrite", "run", "typed_links", sf0001, out])


def test_archive_is_partitioned_by_day_and_restart_safe(spark, sf0001, tmp_path):
    archive = str(tmp_path / "archive")
    args = (spark, prediction_topic(sf0001), archive, str(tmp_path / "q"), str(tmp_path / "ckpt"))
    finish(*start_archive(*args, trigger=CATCH_UP))
    finish(*start_archive(*args, trigger=CATCH_UP))
    days = sorted(d for d in os.listdir(archive) if d.startswith("day="))
    assert days and all(len(d) == len("day=2024.12.30") for d in days)
    got = read_archive(spark, archive)
    want = archived_rows(read_topic(spark, prediction_topic(sf0001)))
    assert got.count() == want.count()
    assert got.select("partition", "offset").exceptAll(want.select("partition", "offset")).count() == 0
    assert got.where(F.col("day").isNull()).count() == 0


def test_active_user_lists_fall_back_to_blocked_plan(spark, sf0001, tmp_path):
    from reelstream.streaming.state import start_active_user_lists

    uf, itf = factors_of(spark, sf0001)
    out = {}
    for name, limit in [("broadcast", 1 << 30), ("blocked", 1)]:
        path = str(tmp_path / name)
        finish(start_active_user_lists(spark, activity_topic(sf0001), uf, itf, path, str(tmp_path / f"ck-{name}"),
                                       CATCH_UP, broadcast_bytes=limit))
        out[name] = sorted(tuple(r) for r in spark.read.parquet(path).select(
            "user_id", "rank", "movie_id", "score").collect())
    assert out["broadcast"] == out["blocked"] and len(out["blocked"]) > 0


def test_csv_inputs_load_like_parquet_inputs(spark, sf0001, tmp_path):
    from reelstream.plans.ingest import catalogue, keyed_ratings, keyed_tags

    csv_dir = str(tmp_path / "csv")
    for name in ["ratings", "tags", "movies"]:
        df = read_input(spark, sf0001, name)
        # Spark's CSV writer quotes fields with quotes, separators and line breaks (tags have all three).
        (df.coalesce(1).write.option("header", "true").option("quote", '"').option("escape", '"')
         .option("quoteAll", "true").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(os.path.join(tmp_path, f"{name}_dir")))
        part = [f for f in os.listdir(tmp_path / f"{name}_dir") if f.endswith(".csv")][0]
        os.makedirs(csv_dir, exist_ok=True)
        os.rename(tmp_path / f"{name}_dir" / part, os.path.join(csv_dir, f"{name}.csv"))
    for fn, name in [(keyed_ratings, "ratings"), (keyed_tags, "tags"), (catalogue, "movies")]:
        a = fn(read_input(spark, sf0001, name))
        b = fn(read_input(spark, csv_dir, name, fmt="csv"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
