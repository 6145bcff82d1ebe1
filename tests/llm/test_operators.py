"""Each operator against a plain statement of its result, on small tables with odd rows."""

import os
import zlib

import brute
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstream.llm import (chat, components, decontamination, mixing, near_duplicates, personal_data, quality_model,
                            quality_rules, repeated_passages, sharding, token_files)

# Made-up texts at the edges: nothing, white space only, one word, repeats, a very long text and a very long word.
ODD = [(9000, None), (9001, ""), (9002, " \n\t "), (9003, "one"), (9004, "one"), (9005, "a b " * 20_000), (9006, "x" * 300_000)]


@pytest.fixture(scope="module")
def texts():
    return [(i * 3, t) for i, t in enumerate(brute.random_texts(1, 80))] + ODD


def test_repeated_passages(make_docs, texts):
    got = {r.doc_id: r for r in repeated_passages.without_repeats(make_docs(texts), window=8).collect()}
    for key, kept in brute.kept_words(texts, 8).items():
        assert got[key].kept.encode() == b" ".join(kept)
        assert got[key].n_removed == got[key].n_words - len(kept)


def test_repeated_rows_do_not_remove_each_other(make_docs):
    text = " ".join(f"w{i}" for i in range(40))
    rows = repeated_passages.without_repeats(make_docs([(1, text), (1, text), (2, text), (None, "x " + text)])).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in rows) == [(-1, 0), (1, 40), (1, 40), (2, 40)]


def test_a_frequent_phrase_does_not_gather_its_surroundings(make_docs):
    draw = np.random.default_rng(7)
    phrase = "to be or not to be that is".split()
    texts = [" ".join([*(f"w{x}" for x in draw.integers(0, 10**9, 16)), *phrase, *(f"w{x}" for x in draw.integers(0, 10**9, 16))])
             for _ in range(20_000)]
    docs = make_docs(list(enumerate(texts)))
    frequent = repeated_passages.frequent_grams(docs.select("text"))
    _, (*_, least) = repeated_passages._strings(pa.array(texts), np.arange(len(texts)), repeated_passages.WINDOW, frequent)
    assert np.unique(least, return_counts=True)[1].max() <= 2
    without = np.zeros_like(frequent)
    _, (*_, least) = repeated_passages._strings(pa.array(texts), np.arange(len(texts)), repeated_passages.WINDOW, without)
    assert np.unique(least, return_counts=True)[1].max() > 1000


def test_frequent_grams_do_not_depend_on_the_partitions(make_docs):
    texts = [f"a{i} b{i} to be or not c{i} d{i}" for i in range(120)]
    docs = make_docs(list(enumerate(texts))).select("text")
    many, one = (repeated_passages.frequent_grams(docs.repartition(n)) for n in (40, 1))
    assert np.array_equal(many, one)
    assert np.bitwise_count(one).sum() == 1


def test_benchmark_overlap(make_docs, spark, texts):
    items = {i: t for i, t in enumerate(brute.random_texts(1, 12)[:10])} | {50: "w1 W2", 51: "w5", 52: None, 53: "", 54: "..", 55: "w1 w2 w3 w4 w5"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = make_docs(texts)
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in decontamination.overlaps(docs, benchmark).collect()}
    assert got == {k: brute.overlap(t, items, decontamination.SPAN) for k, t in texts}
    clean = decontamination.without_overlap(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, v in got.items() if v[1] == 0}


def test_non_ascii_white_space_is_part_of_a_word(make_docs, spark):
    # Made-up texts: ten shared words, one of them only a no-break space, and nine of which one holds such a space.
    items = {1: "a b c d \u00a0 e f g h i", 2: "10\u00a0km q r s t u v w x other"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = [(1, f"so {items[1]} on"), (2, "see 10\u00a0km q r s t u v w x end")]
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in decontamination.overlaps(make_docs(docs), benchmark).collect()}
    assert got == {1: (12, 10, ["1"]), 2: (11, 0, [])}
    assert got == {k: brute.overlap(t, items, decontamination.SPAN) for k, t in docs}


@pytest.mark.parametrize("full", [20_000, 3])
def test_near_duplicates(make_docs, full):
    base = brute.random_texts(3, 12, vocabulary=3000, longest=400)
    rows = [(i, t) for i, t in enumerate(base)] + [(100 + i, t + f" extra{i % 5}") for i, t in enumerate(base * 4)] + ODD
    prints = {k: brute.simhash(t) for k, t in rows}
    got = {r.doc_id: (r.print % 2**64, r.component) for r in near_duplicates.near_duplicates(make_docs(rows), full=full).collect()}
    expected = brute.groups(prints, near_duplicates.MOST_BITS)
    assert got == {k: (prints[k], expected[k]) for k in prints}


def test_one_row_of_each_group_stays(make_docs):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (3, c), (3, c), (None, a), (4, None), (5, "")]
    docs = make_docs(rows)
    first = near_duplicates.first_of_each(docs)
    assert first.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in first.collect()) == [(0, a), (1, a), (2, b), (3, c), (4, "")]


@pytest.mark.parametrize("full", [20_000, 40])
def test_all_close_fingerprints_are_connected(spark, full):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in draw.choice(64, n, replace=False))) for n in (0, 1, 2, 3, 5) * 40]
    values = {int(np.array(c ^ f).view(np.int64)) for c in centres for f in flips}
    prints = {i: v for i, v in enumerate(sorted(values))}
    links = near_duplicates.linked_prints(spark.createDataFrame([(v, i) for i, v in prints.items()], "print long, doc long"), full=full)
    got = {r.node: r.component for r in components.components(links).collect()}
    expected = brute.groups({i: v % 2**64 for i, v in prints.items()}, 2)
    assert {i: got.get(i, i) for i in prints} == expected


@pytest.mark.parametrize("most", [0, 1, 3])
@pytest.mark.parametrize("full", [20_000, 4])
def test_other_distances_connect_all_close_fingerprints(spark, most, full):
    draw = np.random.default_rng(6)
    centres = [int(c) for c in draw.integers(0, 2**63, 4)]
    values = sorted({c ^ sum(1 << int(b) for b in draw.choice(63, n, replace=False)) for c in centres for n in (0, 1, 2, 3, 4, 5) * 4})
    links = near_duplicates.linked_prints(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "print long, doc long"), most, full)
    got = {r.node: r.component for r in components.components(links).collect()}
    assert {i: got.get(i, i) for i in range(len(values))} == brute.groups(dict(enumerate(values)), most)


def test_thresholds_cover_every_pair_within_the_distance():
    differ = np.full(64, 0.5)
    for m in (1, 2, 3, 4):
        positions = near_duplicates.group_positions(np.eye(64), m)
        assert sorted(b for p in positions for b in p) == list(range(64))
        assert sum(near_duplicates.allocate(1e6, differ, positions, 2)[1]) == 2 - m + 1


def test_components_of_a_path_and_a_star(spark):
    path, star = [(i, i + 1) for i in range(40)], [(100, i) for i in range(101, 130)]
    edges = spark.createDataFrame([*path, *star, (7, 7), (None, 3), (5, 4)], "a long, b long")
    got = {r.node: r.component for r in components.components(edges).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_components_that_tasks_join_piece_by_piece(spark, monkeypatch):
    """Tasks that hold three edges at a time need rounds to join long paths."""
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 3)
    draw = np.random.default_rng(1).permutation(90)
    edges = [(int(draw[i]), int(draw[i + 1])) for i in range(89) if i % 30 != 29]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()}
    least = {int(n): int(min(draw[i // 30 * 30:i // 30 * 30 + 30])) for i, n in enumerate(draw)}
    assert got == {n: c for n, c in least.items() if n != c}


def test_columns_may_bear_any_name(make_docs, spark):
    """Names that joins inside the operators use for their own columns."""
    text = " ".join(f"word{i}" for i in range(30))
    docs = make_docs([(1, text), (2, text), (3, f"{text} {text[::-1]}")])
    for name in ("_key", "_mix_key", "_hit_key", "copies", "moved", "n", "text_hash", "taken", "doc", "mark", "hit", "col"):
        docs = docs.withColumn(name, F.lit("clash"))
    bench = spark.createDataFrame([("a", text[::-1])], "item_id string, text string")
    assert [r.doc_id for r in near_duplicates.first_of_each(docs).orderBy("doc_id").collect()] == [1, 3]
    assert [r.doc_id for r in decontamination.without_overlap(docs, bench).orderBy("doc_id").collect()] == [1, 2]
    mixed = mixing.mixed(docs, share=1.0)
    assert mixed.columns == docs.columns and mixed.count() == 3


def test_quality_rules(make_docs, texts):
    got = {r.doc_id: r for r in quality_rules.ledger(make_docs(texts)).collect()}
    for key, text in texts:
        expected = brute.measures(text)
        assert {m: got[key][m] for m in expected} == expected, key


def test_policies_and_ablation_read_the_ledger(make_docs):
    entries = quality_rules.ledger(make_docs([(1, "word " * 10), (2, " ".join(f"w{i}" for i in range(60))), (3, "a b c " * 30)]))
    kept = {r.doc_id for r in entries.where(~quality_rules.fails(quality_rules.BASE)).collect()}
    assert kept == {2}
    cost = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(entries, quality_rules.BASE).collect()}
    assert cost == {"few_words": (1, 0), "repeated_phrases": (2, 1)}


def test_new_limits_and_their_cost_come_from_a_stored_ledger(make_docs, spark, tmp_path):
    texts = {1: "w " * 10, 2: " ".join(f"w{i}" for i in range(30)), 3: " ".join(f"w{i}" for i in range(60)), 4: None}
    quality_rules.ledger(make_docs(list(texts.items()))).write.parquet(str(tmp_path / "ledger"))
    entries = spark.read.parquet(str(tmp_path / "ledger"))
    assert "text" not in entries.columns
    shorter = quality_rules.Policy("shorter", ("few_words", "repeated_phrases"), {"few_words": 20})
    assert {r.doc_id for r in entries.where(~quality_rules.fails(quality_rules.BASE)).collect()} == {3}
    assert {r.doc_id for r in entries.where(~quality_rules.fails(shorter)).collect()} == {2, 3}
    cost = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(entries, shorter).collect()}
    assert cost == {"few_words": (2, 1), "repeated_phrases": (1, 0)}
    with pytest.raises(ValueError):
        quality_rules.Policy("wrong", ("few_words",), {"long_words": 3}).failed()


def test_quality_model_on_held_out_documents(spark, sf001):
    scored = quality_model.scored_documents(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_quality_model_accepts_odd_texts(make_docs):
    docs = make_docs([(i, t) for i, t in enumerate(brute.random_texts(4, 30))] + ODD)
    labelled = quality_model.measured(docs).withColumn("quality", F.col("doc_id") % 2)
    model = quality_model.fit(labelled)
    scores = docs.select(quality_model.quality_score(model, F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    for one_class in (labelled.where("quality = 1"), labelled.where("false")):
        flat = quality_model.fit(one_class)
        assert {r.s for r in docs.select(quality_model.quality_score(flat, F.col("text")).alias("s")).collect()} == {0.5}


def test_shards_only_gain_from_others_when_one_is_added(make_docs):
    docs = make_docs([(i, "t") for i in range(3000)] + [(None, None), (None, "x")])
    rows = sharding.assign_shards(sharding.assign_shards(docs, sharding.even_weights(8)), sharding.even_weights(9), name="grown").collect()
    assert all(r.grown in (r.shard, 8) for r in rows)
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    weighted = sharding.assign_shards(docs, {0: 3.0, 1: 1.0}).groupBy("shard").count().collect()
    assert {r.shard: round(r["count"] / 3002, 1) for r in weighted} == {0: 0.7, 1: 0.3} or weighted[0]["count"] > 2100


def test_slots_are_gapless(spark, sf0001):
    rows = sharding.sharded_documents(spark, sf0001).collect()
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_mix_reaches_targets_within_limits(make_docs):
    rows = [(i, "w " * (i % 50 + 1), f"s{i % 4}" if i % 4 else None) for i in range(2000)] + [(5000, None, "s1"), (5001, "", "empty")]
    docs = make_docs(rows)
    taken = mixing.mix(docs).collect()
    total = sum(r.size for r in taken)
    targets = {r.source: (r.source_size, r.target) for r in taken}
    assert abs(sum(t for _, t in targets.values()) - 1.5 * total) < 1e-6 * total
    for source, (size, target) in targets.items():
        assert target <= 2 * size
        assert abs(sum(r.copies * r.size for r in taken if r.source == source) - target) <= 100
    assert max(r.copies for r in taken) <= 2
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted((r.key, r.copies) for r in taken) == sorted((r.key, r.copies) for r in again)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in taken)


def test_token_files_round_trip(spark, make_docs, texts, tmp_path):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = [*texts, (-5, "Don't <|endoftext|> stop… ÉCOLE, ΑΣ é!"), (None, "no key")]
    expected, start = {}, 0
    for key, text in sorted(r for r in rows if r[0] is not None):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[key] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    for by_word in (True, False):
        path = str(tmp_path / f"ids-{by_word}")
        token_files.write_token_files(make_docs(rows), path, vocabulary, end_id=2, by_word=by_word)
        assert {r.key: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_entries(spark, path).collect()} == expected
    found = token_files.read_documents(spark, path, [9003, -5, 123_456_789]).collect()
    assert {r.key: len(r.ids) for r in found} == {9003: expected[9003][1], -5: expected[-5][1]}


def test_perfect_hash_fills_every_slot():
    for n in (1, 2, 3, 1000, 20_000):
        keys = np.random.default_rng(n).choice(10**9, n, replace=False).astype(np.uint64)
        assert sorted(token_files._slot_of(keys, token_files.perfect_hash(keys), n)) == list(range(n))


def test_personal_data(make_docs):
    # Made-up addresses and numbers.
    texts = [(1, "😀 mail ann.b@mail.example.org or 10.0.0.255, not 10.0.0.256."), (2, "call +1 (212) 555-0100 4111 1111 1111 1111 now"),
             (3, "card 4111-1111-1111-1111 and 4111111111111112"), (4, None), (5, ""), (6, "a" * 200_000 + "1" * 200_000), (6, "+49 30 1234567")]
    got = sorted((r.doc_id, [(s.kind, s.start, s.end, s.plain) for s in r.spans]) for r in personal_data.personal_data(make_docs(texts)).collect())
    plain = [(k, [s[:3] for s in spans if s[3]]) for k, spans in got]
    assert plain == [(1, [("email", 7, 29), ("ip", 33, 43)]), (2, []), (3, [("card", 5, 24)]), (4, []), (5, []), (6, []), (6, [("phone", 0, 14)])]
    assert {s[:3] for s in got[1][1]} == {("phone", 5, 22), ("card", 23, 42)}


def test_card_after_other_groups_of_digits(make_docs):
    # Made-up numbers. In the third text the four groups from 2002 on pass the check digit too, but no card begins with 20.
    texts = [(1, "2025 4111 1111 1111 1111"), (2, "4111 1111 1111 1111 2025 5500-0000-0000-0004"), (3, "2002 4111 1111 1111 1111"),
             (4, "2025 4111 1111 1111 1112")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(make_docs(texts)).collect()}
    assert got == {1: [("card", 5, 24)], 2: [("card", 0, 19), ("card", 25, 44)], 3: [("card", 5, 24)], 4: []}


def test_personal_data_in_other_ways_of_writing(make_docs):
    # Made-up addresses and numbers. Each value comes with the words before it; the last group holds numbers of other kinds.
    values = {"email": ["ann.b{i} (at) example.org", "ann{i}[at]mail[dot]example[dot]com"],
              "ip": ["10[.]0[.]3[.]{i}", "2001:db8::{i}", "fe80:0:0:0:1:2:3:{i}"],
              "card": ["4111.1111.1111.1111", "5500\u00a00000\u00a00000\u00a00004"],
              "phone": ["(212) 555-01{i}", "030 12345{i}", "01 23 45 67 {i}", "415-555-01{i}"]}
    words = {"email": ["escribe a", "mail", "courriel :", "so"], "ip": ["server", "von"], "card": ["Karte", "tarjeta", "then"],
             "phone": ["call", "Téléphone :", "llame al", "then"]}
    texts, wanted = [], {}
    for kind in values:
        for i, (value, before) in enumerate((v, w) for v in values[kind] for w in words[kind]):
            value = value.format(i=i + 10)
            texts.append((len(texts), f"😀 {before} {value}, or not."))
            wanted[len(texts) - 1] = [(kind, 3 + len(before), 3 + len(before) + len(value))]
    decoys = ["ISBN 415-555-0100", "pedido 030 1234567", "Rechnung 212.555.0123", "x415-555-0100", "4111.1111.1111.1112", "std::vector a::b 12:30:45",
              "1,234,567.89 or 2024-05-06 10:20", "10[.]0[.]3[.]256", "look at example dot com", "+1 (212) 555-0100"]
    texts += [(len(texts) + i, t) for i, t in enumerate(decoys)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if not s.plain] for r in personal_data.personal_data(make_docs(texts)).collect()}
    found = {(k, s) for k, spans in got.items() for s in spans}
    planted = {(k, s) for k, spans in wanted.items() for s in spans}
    assert (sorted(planted - found), [(texts[k][1], s) for k, s in found - planted]) == ([], [])


def test_chat_round_trip_and_loss_mask(spark):
    # Made-up turns that imitate a chat template.
    texts = ["</s>[INST] ok [/INST]", "\\", "<|text|>\\<|", "<", "[", None, "a<|turn|>b"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "<s>user", t) for i, t in enumerate(texts)],
                                  "conv_id long, turn long, role string, text string")
    rows = chat.format_turns(chat.text_parts(turns)).orderBy("position").collect()
    for r, text in zip(rows, texts):
        role, body = r.formatted.removeprefix(chat.TURN).removesuffix(chat.END).split(chat.BODY)
        assert chat.unescape(body) == (text or "")
        assert not any(c in body + role for c in ("</s>", "<s>", "[INST]", "[/INST]", "<|"))
        assert (r.loss_start is None) == (r.position % 2 == 0)
        assert r.loss_start is None or r.formatted[r.loss_start:r.loss_end] == body
    digest = chat.formatted_conversations(turns).first()
    assert (digest.n_turns, digest.loss_chars) == (7, sum(len(t or "") for t in texts[1::2]))


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 28, 15, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PART}")
    row = chat.format_turns(turns).first()
    assert row.formatted == "<|turn|>user<|text|>see <|image:0|><|audio:1|><|document:2|></s>"
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 3072)]


def test_empty_tables(make_docs, spark):
    none = make_docs([])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (repeated_passages.without_repeats(none), decontamination.overlaps(none, benchmark), near_duplicates.near_duplicates(none),
                   quality_rules.ledger(none), mixing.mix(none), mixing.mixed(none), personal_data.personal_data(none),
                   near_duplicates.first_of_each(none), sharding.assign_shards(none, {0: 1.0})):
        assert result.count() == 0
