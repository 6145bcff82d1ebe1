"""Whole results of the corpus queries against plain Python, on a small table with odd rows."""

import hashlib
import math
import re
import zlib

import brute
import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelstream.llm import decontamination, mixing, near_duplicates, quality_model, quality_rules, repeated_passages, sharding

# Made-up texts at the edges: nothing, white space only, one word and repeats.
ODD = [(9000, None), (9001, ""), (9002, " \n\t "), (9003, "one"), (9004, "one"), (9005, "a b " * 300)]
WEIGHTS = (5, 2, 1)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, benchmark and labels, and the documents as (doc_id, text, source)."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [(i, t) for i, t in enumerate(brute.random_texts(11, 150))] + ODD
    rows = [(i, t, None if i % 11 == 0 else f"s{int(math.sqrt(i % 50))}") for i, t in texts]
    items = [(i, t) for i, t in enumerate(brute.random_texts(11, 8))] + [(50, "w1 W2"), (51, None)]
    labels = [(i, int(len(t or "") > 250), 0) for i, t, _ in rows]
    for name, data, schema in [("documents", rows, "doc_id long, text string, source string"), ("benchmark", items, "item_id long, text string"),
                               ("labels", labels, "doc_id long, quality int, toxic int")]:
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder), rows, dict(items), labels


def by_id(frame):
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_fingerprints_and_groups(spark, corpus):
    folder, rows, _, _ = corpus
    got = by_id(near_duplicates.grouped_documents(spark, folder))
    prints = {i: brute.simhash(t) for i, t, _ in rows}
    groups = brute.groups(prints, 2)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_rule_verdicts(spark, corpus):
    folder, rows, _, _ = corpus
    got = by_id(quality_rules.judged_documents(spark, folder))
    for i, text, _ in rows:
        m = brute.measures(text)
        failed = m["n_words"] < 50 or 100 * m["n_repeat_words"] > 50 * m["n_words"]
        assert ({k: got[i][k] for k in m}, got[i].base_failed) == (m, failed)
        assert not (failed and got[i].kept)


def test_digests_of_kept_words(spark, corpus):
    folder, rows, _, _ = corpus
    got = by_id(repeated_passages.documents_without_repeats(spark, folder))
    for i, kept in brute.kept_words([(i, t) for i, t, _ in rows], 20).items():
        assert (got[i].n_words - got[i].n_removed, got[i].kept_sha256) == (len(kept), sha(b" ".join(kept)))


def test_benchmark_hits_and_item_digests(spark, corpus):
    folder, rows, items, _ = corpus
    got = by_id(decontamination.overlapping_documents(spark, folder))
    for i, text, _ in rows:
        n_words, n_hit, found = brute.overlap(text, items, 10)
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_words, n_hit, len(found), sha(",".join(found)), n_hit > 0)


def test_scores_equal_plain_class_densities(spark, corpus):
    """Every score from class means and covariances that numpy computes over the learning rows at once."""
    folder, rows, _, labels = corpus
    got = by_id(quality_model.scored_documents(spark, folder))
    x = quality_model.text_statistics(pa.array([t for _, t, _ in rows], pa.large_string()))
    held_out = np.array([zlib.crc32(str(i).encode()) % 3 == 1 for i, *_ in rows])
    label = np.array([q for _, q, _ in labels])
    classes = [x[~held_out & (label == c)] for c in (0, 1)]
    spread = [np.cov(c.T, bias=True) for c in classes]
    pooled = sum(len(c) * s for c, s in zip(classes, spread)) / sum(map(len, classes))
    density = []
    for own, s in zip(classes, spread):
        s = 0.89 * s + 0.1 * pooled + 0.01 * np.eye(len(s)) * np.trace(pooled) / len(s)
        away = x - own.mean(axis=0)
        density.append(np.log(len(own)) - np.linalg.slogdet(s)[1] / 2 - np.einsum("ij,ij->i", away, np.linalg.solve(s, away.T).T) / 2)
    want = 1 / (1 + np.exp(np.clip(density[0] - density[1], -60, 60)))
    for (i, *_), score, out in zip(rows, want, held_out):
        assert got[i].score == pytest.approx(score, abs=1e-6) and got[i].held_out == out
        assert got[i].predicted == int(got[i].score >= 0.5)


def test_shards_are_those_with_the_smallest_draw(spark, corpus):
    folder, rows, _, _ = corpus
    got = by_id(sharding.sharded_documents(spark, folder))

    def winner(key, shards):
        """Each hash seeds the next: first the key as text, then the shard's number."""
        def draw(shard):
            seed = xxhash.xxh64_intdigest(str(key).encode(), 42)
            bits = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) & ((1 << 52) - 1)
            return -math.log((bits + 0.5) / (1 << 52))
        return min(range(shards), key=draw)

    slots = {}
    for i, text, _ in sorted(rows):
        raw, r = (text or "").encode(), got[i]
        assert (r.size, r.text_crc32, r.law, r.shard, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "key", winner(i, 8), winner(i, 9))
        assert r.slot == slots.setdefault(r.shard, 0)
        slots[r.shard] += 1


def test_mix_takes_whole_copies_near_the_targets(spark, corpus):
    folder, rows, _, _ = corpus
    got = by_id(mixing.mixed_documents(spark, folder))
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    sources = sorted({s for *_, s in rows}, key=lambda s: (s is None, s or ""))
    total = {s: sum(sizes[i] for i, _, own in rows if own == s) for s in sources}
    weight = {s: WEIGHTS[n % 3] for n, s in enumerate(sources)}
    target, left, open_sources = {}, 1.5 * sum(total.values()), list(sources)
    while open_sources:        # fill the sources that the shares exceed, then share what is left anew
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > 2 * total[s]]
        target |= {s: 2 * total[s] if full else share * weight[s] for s in full or open_sources}
        left -= sum(target[s] for s in full)
        open_sources = [s for s in open_sources if s not in full] if full else []
    for source in sources:
        own = [i for i, _, s in rows if s == source]
        each = target[source] / max(total[source], 1)
        for i in own:
            assert (got[i]["size"], got[i].source_size) == (sizes[i], total[source])
            assert got[i].target == pytest.approx(target[source])
            assert got[i].taken in (math.floor(each + 1e-9) * sizes[i], math.ceil(each - 1e-9) * sizes[i])
        assert abs(sum(got[i].taken for i in own) - target[source]) <= 0.05 * target[source] + 1
