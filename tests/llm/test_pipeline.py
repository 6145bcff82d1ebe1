"""The five stages one after the other, on the small tables."""

import pytest

import corpus_pipeline
from reelstream.llm.storage import saved, table


def test_stages_keep_the_columns_and_take_effect(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = saved(stage(spark, docs, sf0001), "test")
        counts.append(docs.count())
        assert docs.columns == columns + ["shard"] * (i == 4), name
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert counts[4] == counts[5]


@pytest.mark.parametrize("stage", range(5))
def test_stages_accept_an_empty_table(spark, sf0001, stage):
    empty = table(spark, sf0001, "documents").where("false")
    assert corpus_pipeline.STAGES[stage][1](spark, empty, sf0001).count() == 0


@pytest.mark.parametrize("stage", range(3))
def test_stages_hand_few_texts_at_once_to_python(spark, sf0001, stage):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.unset(setting)
    try:
        corpus_pipeline.STAGES[stage][1](spark, table(spark, sf0001, "documents"), sf0001)
        sizes = spark.range(5000, numPartitions=1).mapInPandas(lambda batches: (b.head(1).assign(id=len(b)) for b in batches), "id long")
        assert max(r.id for r in sizes.collect()) <= 1000
    finally:
        spark.conf.unset(setting)
