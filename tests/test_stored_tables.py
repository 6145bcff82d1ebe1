"""Stored tables: repeated loads never hide the old table, and one user's rows are found without a full scan."""

import os

import pytest
from pyspark.sql import functions as F
from reelstream.plans.ingest import movies_of, ratings_table, run_load_activity
from reelstream.plans.recommend import recommendations_with_titles, top_movies_for_one_user
from reelstream.sources.tables import newest_version


def many_ratings(spark, rating):
    return spark.range(400_000).select((F.col("id") % 20_000).alias("user_id"), (F.col("id") / 20_000).cast("long").alias("movie_id"),
                                       F.lit(rating).cast("float").alias("rating"), F.timestamp_seconds(F.col("id")).alias("timestamp"))


def test_readers_find_the_old_table_during_and_after_a_failed_reload(spark, tmp_path):
    table = ratings_table(str(tmp_path / "ratings"))
    rows = many_ratings(spark, 3.0).limit(1000)
    table.put(rows, "base", in_order=True)
    reading = table.read(spark)
    seen = []

    @F.udf("float")
    def broken(movie):
        """Half of the rows are written before the load fails."""
        if movie:
            raise ValueError("made-up failure of a load")
        return 1.0

    with pytest.raises(Exception, match="made-up failure"):
        table.put(rows.withColumn("rating", broken(F.col("user_id") >= 500)), "base")
    seen += [reading, table.read(spark)]
    os.makedirs(tmp_path / "ratings" / "load=base" / "version=9")        # a reload that has only begun
    seen.append(table.read(spark))
    assert [(df.count(), df.agg(F.max("rating")).first()[0]) for df in seen] == [(1000, 3.0)] * 3
    table.put(rows.withColumn("rating", F.lit(4.0).cast("float")), "base")
    assert table.read(spark).agg(F.min("rating"), F.count("*")).first() == (4.0, 1000)
    assert reading.agg(F.max("rating")).first()[0] == 3.0


def test_loading_twice_gives_the_same_tables(spark, sf0001, tmp_path):
    run_load_activity(spark, sf0001, str(tmp_path))
    first = sorted(map(tuple, ratings_table(str(tmp_path / "ratings")).read(spark).collect()))
    run_load_activity(spark, sf0001, str(tmp_path))
    assert sorted(map(tuple, ratings_table(str(tmp_path / "ratings")).read(spark).collect())) == first
    assert newest_version(spark, str(tmp_path / "rejected_activity")).endswith("version=2")


def scanned_rows(df):
    """Rows that the scans of a collected query read."""
    def scans(plan):
        name = plan.nodeName()
        inner = plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan() if "QueryStage" in name else None
        if inner is not None:
            return scans(inner)
        if name.startswith("Scan parquet"):
            return plan.metrics().apply("numOutputRows").value()
        return sum(scans(plan.children().apply(i)) for i in range(plan.children().size()))

    return scans(df._jdf.queryExecution().executedPlan())


def test_one_user_is_found_without_reading_all(spark, tmp_path):
    table = ratings_table(str(tmp_path / "ratings"))
    table.put(many_ratings(spark, 3.0), "base", in_order=True)
    own = table.read(spark).where("user_id = 12345")
    assert len(own.collect()) == 20
    assert 20 <= scanned_rows(own) <= 400_000 / 8
    everyone = table.read(spark)
    everyone.collect()
    assert scanned_rows(everyone) == 400_000
    vectors = [spark.range(n).select("id", F.array(F.col("id").cast("float")).alias("features")) for n in (20_000, 50)]
    lists = top_movies_for_one_user(table.read(spark), *vectors, user_id=12345)
    assert [r.movie_id for r in lists.orderBy("rank").collect()] == list(range(49, 39, -1))
    assert top_movies_for_one_user(table.read(spark), *vectors, user_id=20_001).count() == 0
