"""Token-id files: raw ids in shards, found through a minimal perfect hash.

A token file set is a Parquet table with one row for each shard. ``ids`` holds
the shard's token ids and nothing else, little-endian, 16 or 32 bits wide, so a
training reader can map it straight into memory. Documents lie in ascending key
order, within and across shards.

Each shard has an index that maps its keys to places in ``ids``. Keys are hashed
to small buckets, and each bucket stores a seed that sends its keys to free slots
(hash and displace), so n keys fill exactly n slots. A slot stores a fingerprint
of its key, with the start and length of the document. A lookup is one seed, one
slot and one comparison, whatever the number of keys.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.storage import shuffle_partitions, table
from reelstream.llm.words import mix
from reelstream.session import new_work_dir

ship_by_value(__name__)

SHARD_BYTES = 16 << 20
KEYS_PER_SEED = 4
CACHED_WORDS = 1_000_000
SLOT = np.dtype([("print", "<u4"), ("tokens", "<u4"), ("start", "<u8")])
SHARD = ("first_key long, last_key long, n_docs long, n_tokens long, id_bytes int, keys binary, seeds binary, "
         "slots binary, ids binary")
# Letters whose lower case and composed form are plain, then ASCII punctuation other than the apostrophe.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Byte-level vocabularies write bytes as characters: visible ones as themselves, the others from U+0100 on.
HIDDEN_BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class WordIds(dict):
    """Token ids of white-space separated words, as packed bytes, encoded when first asked for.

    For byte-level tokenizers that fold case and whose pre-tokens never hold white
    space: a text's ids are then its words' ids in order. Letters and the
    punctuation after them are separate pre-tokens and are looked up apart, which
    keeps the table small, and plain letters go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer, dtype: np.dtype):
        super().__init__()
        self.tokenizer, self.model, self.dtype = tokenizer, tokenizer.model, dtype

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text)
        if plain is None:
            ids = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif plain[2] or plain[1] != plain[1].lower():
            ids = self[plain[1].lower().encode()] + (self[plain[2].encode()] if plain[2] else b"")
        else:
            ids = self._packed([t.id for t in self.model.tokenize(word.decode("latin-1").translate(HIDDEN_BYTES))])
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.dtype).tobytes()


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys) % np.uint64(buckets)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Seeds, one per bucket, that send the distinct ``keys`` (uint64) to all slots 0 to n - 1."""
    n = len(keys)
    buckets = max(1, -(-n // KEYS_PER_SEED))
    bucket = _bucket(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    seeds, free = np.zeros(buckets, dtype=np.uint32), np.ones(n, dtype=bool)
    for b in np.argsort(-np.diff(edges), kind="stable"):
        own = keys[order[edges[b]:edges[b + 1]]]
        if len(own) == 0:
            break
        lo, width = 0, 64
        while True:
            tried = np.arange(lo, lo + width, dtype=np.uint64)
            slots = (mix(own[None, :] + mix(tried + np.uint64(1))[:, None]) % np.uint64(n)).astype(np.int64)
            fits = free[slots].all(axis=1)
            if len(own) > 1:
                fits &= (np.diff(np.sort(slots, axis=1), axis=1) != 0).all(axis=1)
            if fits.any():
                seeds[b] = lo + int(fits.argmax())
                free[slots[fits.argmax()]] = False
                break
            lo, width = lo + width, min(width * 2, 1 << 16)
    return seeds


def look_up(keys: np.ndarray, seeds: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Slot rows (start, tokens, print) of int64 ``keys`` in one shard; ``tokens`` is 0 where the fingerprint differs."""
    hashed = keys.view(np.uint64)
    found = slots[_slot_of(hashed, seeds, len(slots))]
    found["tokens"][found["print"] != _print(hashed)] = 0
    return found


def _print(hashed: np.ndarray) -> np.ndarray:
    return (mix(hashed ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def _slot_of(hashed: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    seed = seeds[_bucket(hashed, len(seeds))].astype(np.uint64)
    return (mix(hashed + mix(seed + np.uint64(1))) % np.uint64(n)).astype(np.int64)


def _shard(keys: list[int], ids: list[bytes], id_bytes: int) -> dict:
    """One shard row from documents in key order."""
    own, first = np.unique(np.array(keys, dtype="<i8"), return_index=True)
    tokens = np.add.reduceat(np.array([len(i) // id_bytes for i in ids], dtype=np.int64), first)
    hashed = own.view(np.uint64)
    seeds = perfect_hash(hashed)
    slots = np.zeros(len(own), dtype=SLOT)
    slots[_slot_of(hashed, seeds, len(own))] = np.rec.fromarrays([_print(hashed), tokens, np.cumsum(tokens) - tokens], dtype=SLOT)
    return {"first_key": keys[0], "last_key": keys[-1], "n_docs": len(own), "n_tokens": int(tokens.sum()),
            "id_bytes": id_bytes, "keys": own.tobytes(), "seeds": seeds.astype("<u4").tobytes(),
            "slots": slots.tobytes(), "ids": b"".join(ids)}


def _encode(vocabulary: bytes, end_id: int, cuts: np.ndarray, by_word: bool) -> Callable:
    """(key, text) rows to (part, key, ids) rows; ``cuts`` are the last keys of all parts but the last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(vocabulary)
        dtype = id_type(tokenizer.get_vocab_size())
        words, end = WordIds(tokenizer, dtype), np.array([end_id], dtype=dtype).tobytes()
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            if by_word:
                ids = [b"".join(map(words.__getitem__, t.encode().split())) + end for t in texts]
            else:
                ids = [np.array(e.ids, dtype=dtype).tobytes() + end
                       for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            part = np.searchsorted(cuts, batch.column(0).to_numpy()).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part), batch.column(0), pa.array(ids, pa.binary())],
                                             names=["part", "key", "ids"])
    return run


def id_type(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def _pack(id_bytes: int) -> Callable:
    """Sorted (part, key, ids) rows to shard rows of about ``SHARD_BYTES``."""
    schema = pa.schema([("first_key", pa.int64()), ("last_key", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()),
                        ("id_bytes", pa.int32()), *[(c, pa.binary()) for c in ("keys", "seeds", "slots", "ids")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, size = [], [], 0
        for batch in batches:
            for key, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if size and size + len(own) > SHARD_BYTES and key != keys[-1]:
                    yield pa.RecordBatch.from_pylist([_shard(keys, ids, id_bytes)], schema)
                    keys, ids, size = [], [], 0
                keys.append(key)
                ids.append(own)
                size += len(own)
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(keys, ids, id_bytes)], schema)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                      text: str = "text", by_word: bool = False) -> None:
    """Encode every text, append ``end_id``, and write shards in ascending key order.

    Keys are integers. A null text is empty and gives ``end_id`` alone. Rows that
    share a key form one entry, their ids one after the other. Rows with a null
    key are left out, since nothing could find them. ``by_word`` is a faster way
    with the same ids, for tokenizers that ``WordIds`` suits.

    Quantiles of the keys cut the table into parts before anything is encoded, so
    each text is encoded once and only ids are shuffled.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, "rb") as f:
        vocabulary = f.read()
    id_bytes = id_type(Tokenizer.from_buffer(vocabulary).get_vocab_size()).itemsize
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    parts = shuffle_partitions(docs.sparkSession)
    cuts = np.unique(rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts)).astype(np.int64)
    encoded = rows.mapInArrow(_encode(vocabulary, end_id, cuts, by_word), "part int, key long, ids binary")
    (encoded.repartitionById(parts, F.col("part")).sortWithinPartitions("key", "ids")
     .mapInArrow(_pack(id_bytes), SHARD).write.option("compression", "none").parquet(path))


def _entries(wanted: np.ndarray | None) -> Callable:
    """Shard rows to (first_key, key, local start, n_tokens, ids) rows, of all keys or of the ``wanted`` ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                keys = np.frombuffer(shard["keys"], dtype="<i8") if wanted is None else wanted
                found = look_up(keys, np.frombuffer(shard["seeds"], dtype="<u4"), np.frombuffer(shard["slots"], dtype=SLOT))
                keys, found = keys[found["tokens"] > 0], found[found["tokens"] > 0]
                width = shard["id_bytes"]
                for lo in range(0, len(keys), 1000):
                    start, n = found["start"][lo:lo + 1000].astype(np.int64), found["tokens"][lo:lo + 1000].astype(np.int64)
                    ids = [np.frombuffer(shard["ids"], f"<u{width}", c, s * width).astype("<u4") for s, c in zip(start, n)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), shard["first_key"])), pa.array(keys[lo:lo + 1000]), pa.array(start),
                         pa.array(n), pa.array([zlib.crc32(i) for i in ids], pa.int64())]
                        + [pa.array(ids, pa.list_(pa.uint32())).cast(pa.list_(pa.int64()))] * (wanted is not None),
                        names=["first_key", "key", "start", "n_tokens", "ids_crc32"] + ["ids"] * (wanted is not None))
    return run


def read_documents(spark: SparkSession, path: str, keys: Sequence[int]) -> DataFrame:
    """(key, ids) of the given documents. Only shards whose key range holds one of them are opened."""
    wanted = np.unique(np.array(keys, dtype=np.int64))
    shards = spark.read.parquet(path)
    near = reduce(lambda a, b: a | b, [(F.col("first_key") <= int(k)) & (F.col("last_key") >= int(k)) for k in wanted], F.lit(False))
    return shards.where(near).mapInArrow(
        _entries(wanted), "first_key long, key long, start long, n_tokens long, ids_crc32 long, ids array<long>").select("key", "ids")


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """For each key: its place in the sequence of all ids, its number of ids, and a checksum of them."""
    shards = spark.read.parquet(path)
    earlier = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("first_key", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    entries = shards.mapInArrow(_entries(None), "first_key long, key long, start long, n_tokens long, ids_crc32 long")
    return entries.join(before, "first_key").select("key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token files and return what the files hold for each of them.

    The vocabulary is ``word_bpe_49k.json`` in ``tokenizer_dir``, by default the
    folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, vocabulary, end_id=2, by_word=True)
    return read_entries(spark, path).withColumnRenamed("key", "doc_id")
