"""Quality classifier: regularised quadratic discriminant analysis.

Each document becomes a vector of text statistics, transformed so that they are
closer to normal. Each class gets a mean and a covariance that is shrunk towards
the pooled covariance and towards a multiple of the identity. A document's score
is the logistic function of the difference of the two log densities; Mahalanobis
distances use the inverse Cholesky factors, computed once and kept in the model.

Training reads sums and products of statistics that every task adds up for its
own rows, so all labelled rows count and the driver sees a few hundred numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.storage import saved, table
from reelstream.llm.words import Words, byte_table, find_words, text_groups

ship_by_value(__name__)

STATISTICS = ("words", "word length", "capitals", "digits", "symbols", "full stops and commas", "exclamation marks",
              "non-ASCII", "line length", "repeated neighbours", "distinct words", "words without letters",
              "words ending in a symbol", "words in capitals")
UPPER = byte_table(bytes(range(65, 91)))
DIGIT = byte_table(b"0123456789")
SYMBOL = byte_table(b"#*$%&|<>{}[]\\^~=_@+/")
LETTER = byte_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
HIGH = byte_table(bytes(range(192, 256)))


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Square root of a share's arcsine, which spreads small shares; 0 for empty texts."""
    return np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))


def statistics(words: Words) -> np.ndarray:
    """One row of transformed statistics for each text, in the order of ``STATISTICS``."""
    n, texts = words.counts, words.text_of_word()
    size = np.diff(words.offsets)
    hashes = words.hashes()

    def words_where(flag: np.ndarray) -> np.ndarray:
        return np.bincount(texts[flag], minlength=len(n))

    def in_words(byte_flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(words.data) + 1, dtype=np.int32)
        np.cumsum(byte_flags[words.data], out=total[1:])
        return total[words.ends] - total[words.starts]

    letters, capitals = in_words(LETTER), in_words(UPPER)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    order = np.lexsort((hashes, texts))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (texts[order][1:] != texts[order][:-1])
    distinct = np.bincount(texts[order][new], minlength=len(n))
    in_text = np.bincount(texts, weights=words.ends - words.starts, minlength=len(n))
    return np.column_stack([
        np.log1p(n), np.log1p(in_text / np.maximum(n, 1)), _share(words.per_text(UPPER), size),
        _share(words.per_text(DIGIT), size), _share(words.per_text(SYMBOL), size),
        _share(words.per_text(byte_table(b".,")), size), _share(words.per_text(byte_table(b"!?")), size),
        _share(words.per_text(HIGH), size), np.log1p(size / (1 + words.per_text(byte_table(b"\n")))),
        _share(words_where(again), n), np.log1p(distinct) - np.log1p(n), _share(words_where(letters == 0), n),
        _share(words_where(SYMBOL[words.data[words.ends - 1]]) if len(hashes) else np.zeros(len(n)), n),
        _share(words_where((capitals >= 2) & (in_words(byte_table(bytes(range(97, 123)))) == 0)), n)])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """``statistics`` of an Arrow array of texts; null counts as empty."""
    parts = [statistics(find_words(data, offsets)) for _, _, data, offsets in text_groups(texts)]
    return np.concatenate(parts) if parts else np.empty((0, len(STATISTICS)))


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log-density constants of the classes 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1, between 0 and 1."""
        density = [c - 0.5 * np.square((x - m) @ w.T).sum(axis=1)
                   for m, w, c in zip(self.means, self.whiten, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -60, 60)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = pa.array(text_statistics(batch.column(1)).ravel())
        rows = pa.ListArray.from_arrays(pa.array(np.arange(0, len(x) + 1, len(STATISTICS)), pa.int32()), x)
        yield pa.RecordBatch.from_arrays([batch.column(0), rows], names=["key", "statistics"])


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, statistics) of every row, from its whole text."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_measure, f"key {rows.schema['key'].dataType.simpleString()}, statistics array<double>").withColumnRenamed("key", key)


def _table(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums and products of the statistics of each class, with a leading 1 for the counts."""
    total = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        x = _table(batch.column(1))
        x = np.column_stack([np.ones(len(x)), x])
        y = batch.column(0).to_numpy()
        for c in (0, 1):
            total[c] += x[y == c].T @ x[y == c]
    c, i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(a.ravel(), pa.int32()) for a in (c, i, j)] + [pa.array(total.ravel())],
                                     names=["label", "i", "j", "value"])


def fit(labelled: DataFrame, label: str = "quality", shrink_to_pooled: float = 0.1,
        shrink_to_identity: float = 0.01) -> QualityModel:
    """Fit on all rows (label, statistics) whose ``label`` is 0 or 1; other labels are ignored.

    If a class has no rows there is nothing to tell apart, and the model scores
    every text 0.5. ``shrink_to_pooled`` and ``shrink_to_identity`` are
    the shares of the pooled covariance and of its mean variance.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), "statistics")
    sums = (rows.mapInArrow(_sums, "label int, i int, j int, value double")
            .groupBy("label", "i", "j").agg(F.sum("value").alias("value")).collect())
    size = len(STATISTICS) + 1
    total = np.zeros((2, size, size))
    for r in sums:
        total[r.label, r.i, r.j] = r.value
    n = total[:, 0, 0]
    if n.min() == 0:
        return QualityModel(np.zeros((2, size - 1)), np.zeros((2, size - 1, size - 1)), np.zeros(2))
    means = total[:, 0, 1:] / n[:, None]
    spread = [total[c, 1:, 1:] / n[c] - np.outer(means[c], means[c]) for c in (0, 1)]
    pooled = (n[0] * spread[0] + n[1] * spread[1]) / n.sum()
    scale = np.eye(size - 1) * max(np.trace(pooled) / (size - 1), 1e-9)
    whiten, constants = [], []
    for c in (0, 1):
        s = (1 - shrink_to_pooled - shrink_to_identity) * spread[c] + shrink_to_pooled * pooled + shrink_to_identity * scale
        factor = np.linalg.cholesky(s)
        whiten.append(np.linalg.inv(factor))
        constants.append(np.log(n[c] / n.sum()) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whiten), np.array(constants))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality, computed over the whole text."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_statistics(pa.array(texts, type=pa.large_string(), from_pandas=True))))

    return F.pandas_udf(score, "double")(text)


def learning_rows(spark: SparkSession, data_dir: str, statistics: DataFrame) -> DataFrame:
    """(quality, statistics) of the labelled documents, without the third that is held out for measuring.

    Only statistics meet the labels, so no text is shuffled.
    """
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return statistics.join(labels, "doc_id").select("quality", "statistics")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen the held-out rows."""
    statistics = saved(measured(table(spark, data_dir, "documents")), "quality-model")
    model = fit(learning_rows(spark, data_dir, statistics))

    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows)) if len(rows) else [], dtype=float)

    scored = statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                               F.pandas_udf(score, "double")("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
