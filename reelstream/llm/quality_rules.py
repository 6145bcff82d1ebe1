"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document, over its whole text. The ledger
keeps the measurements and one bit per failed rule, and is stored as a table. A
policy is a named set of rules, with limits of its own where it wants other ones.
Applying another version of it, or asking what a rule costs, reads the ledger and
never the texts: a bitwise operation, after the bits of rules with changed limits
are set anew from the stored measurements.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.storage import saved, table
from reelstream.llm.words import IN_WORD, Words, byte_table, find_words, mix, text_groups, window_hashes

ship_by_value(__name__)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words")
SYMBOLS = byte_table(b"#*$%&|<>")
CONTINUES = byte_table(bytes(range(128, 192)))
LETTERS = byte_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
NOT_NEWLINE = byte_table(b"\n", inside=False)


@dataclass(frozen=True)
class Rule:
    """A condition on the measures that is true when a document fails, and the limit that the ledger's bits use."""

    condition: str
    limit: int

    def failed(self, limit: int | None = None) -> Column:
        return F.expr(self.condition.format(limit=self.limit if limit is None else int(limit)))


# Rules by name, in bit order. New rules go to the end, so that bits in stored ledgers keep their meaning.
# For the same reason a rule's own limit stays as it is: policies set other ones.
RULES: Mapping[str, Rule] = {
    "few_words": Rule("n_words < {limit}", 50),
    "repeated_phrases": Rule("100 * n_repeat_words > {limit} * n_words", 50),
    "many_symbols": Rule("100 * n_symbols > {limit} * n_words", 10),
    "repeated_lines": Rule("100 * n_dup_lines > {limit} * n_lines", 50),
    "short_words": Rule("word_chars < {limit} * n_words", 2),
    "long_words": Rule("word_chars > {limit} * n_words", 20),
    "few_letters": Rule("100 * n_letter_words < {limit} * n_words", 70),
}


def _bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


@dataclass(frozen=True)
class Policy:
    """A version of the rules in force: a document is kept when it fails none of them.

    ``limits`` replaces the limits of some of the rules.
    """

    version: str
    rules: Sequence[str]
    limits: Mapping[str, int] = field(default_factory=dict)

    def failed(self) -> Column:
        """The bits of this policy's rules that a ledger row fails."""
        unknown = {*self.rules, *self.limits} - {*RULES} | {*self.limits} - {*self.rules}
        if unknown:
            raise ValueError(f"not among the rules of policy {self.version}: {sorted(unknown)}")
        stored = sum(_bit(r) for r in self.rules if r not in self.limits)
        bits = F.col("failed").bitwiseAND(F.lit(stored).cast("long"))
        for rule, limit in self.limits.items():
            bits = bits.bitwiseOR(F.when(RULES[rule].failed(limit), F.lit(_bit(rule))).otherwise(F.lit(0)).cast("long"))
        return bits


BASE = Policy("base", ("few_words", "repeated_phrases"))
CURRENT = Policy("current", tuple(RULES))


def _firsts(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: its (text, hash) group and the groups' sizes."""
    _, group, count = np.unique(hashes ^ mix(texts.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    return group, count


def _duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those among them equal to an earlier line of the text."""
    lines = find_words(words.data, words.offsets, NOT_NEWLINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    texts = lines.text_of_word()[filled]
    total = np.bincount(texts, minlength=len(words.counts))
    keys = np.unique(np.column_stack([texts.astype(np.uint64), lines.hashes()[filled]]), axis=0)
    return total, total - np.bincount(keys[:, 0].astype(np.int64), minlength=len(total))


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words inside a window of ``size`` words that occurs twice or more in the text."""
    texts = words.text_of_word()
    windows = window_hashes(words.hashes(), size)
    whole = np.flatnonzero(texts[:len(windows)] == texts[size - 1:]) if len(windows) else np.empty(0, dtype=np.int64)
    group, count = _firsts(texts[whole], windows[whole])
    twice = whole[count[group] > 1]
    edge = np.zeros(len(texts) + 1, dtype=np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + size, -1)
    return np.bincount(texts[np.cumsum(edge[:-1]) > 0], minlength=len(words.counts))


def measure(words: Words) -> list[np.ndarray]:
    """The measures of each text, in the order of ``MEASURES``."""
    letters = np.zeros(len(words.data) + 1, dtype=np.int32)
    np.cumsum(LETTERS[words.data], out=letters[1:])
    with_letter = letters[words.ends] > letters[words.starts]
    lines, repeated = _duplicate_lines(words)
    return [words.counts, words.per_text(IN_WORD & ~CONTINUES), words.per_text(SYMBOLS), lines, repeated,
            _repeated_words(words), np.bincount(words.text_of_word()[with_letter], minlength=len(words.counts))]


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in text_groups(batch.column(1)):
            columns = [pa.array(np.asarray(m, dtype=np.int64)) for m in measure(find_words(data, offsets))]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *columns], names=["key", *MEASURES])


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: key, measures, and ``failed`` with one bit for each rule.

    A null text has no words. Repeated rows give repeated ledger rows.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()
    measured = docs.select(F.col(key), F.col(text)).mapInArrow(
        _measures, f"key {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = sum((rule.failed().cast("long") * _bit(name) for name, rule in RULES.items()), F.lit(0).cast("long"))
    return measured.withColumn("failed", bits).withColumnRenamed("key", key)


def fails(policy: Policy) -> Column:
    return policy.failed() != 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those kept if only this rule were dropped."""
    by_bits = entries.groupBy(policy.failed().alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(_bit(r)).cast("long").alias("bit"))
                                for r in policy.rules]))
    return (by_bits.select("bits", "n", rules.alias("r")).groupBy(F.lit(policy.version).alias("version"), "r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone")))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failure bits and verdict of every document under the current policy, from a stored ledger."""
    return saved(ledger(table(spark, data_dir, "documents")), "quality-rules").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE).alias("base_failed"), (~fails(CURRENT)).alias("kept"), "failed")
