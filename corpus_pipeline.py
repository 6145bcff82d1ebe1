"""From raw documents to training shards, in five stages.

Bad documents go, one document of each near-duplicate group stays, documents that
share passages with a benchmark go, sources are brought to their target weights,
and every remaining row gets a shard. Each stage works on all rows that the
previous one wrote, so a failed run can continue from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.llm.decontamination import without_overlap
from reelstream.llm.mixing import mixed
from reelstream.llm.near_duplicates import first_of_each
from reelstream.llm.quality_model import fit, held_out, learning_rows, measured, quality_score
from reelstream.llm.sharding import assign_shards, even_weights
from reelstream.llm.storage import saved, table

SHARDS = 8
# Whole texts that tasks hand to Python at once. Both sides hold a batch in memory, often more than once.
TEXTS_PER_BATCH = 1000


def in_small_batches(spark: SparkSession) -> None:
    """Bound the memory of this session's Python tasks; a smaller batch size that was set before stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, str(TEXTS_PER_BATCH))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled documents in ``data_dir``."""
    in_small_batches(spark)
    learned_from = table(spark, data_dir, "documents").where(~held_out(F.col("doc_id")))
    model = fit(learning_rows(spark, data_dir, measured(learned_from)))
    return docs.where(quality_score(model, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    in_small_batches(spark)
    return first_of_each(docs)


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark in ``data_dir``."""
    in_small_batches(spark)
    return without_overlap(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target."""
    return mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows with the column ``shard``; copies of a document share one."""
    return assign_shards(docs, even_weights(SHARDS))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_overlap),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
