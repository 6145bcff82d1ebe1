"""Lines that many documents share, against a plain count."""

from collections import defaultdict

import pytest

from reelstream.llm.repeated_lines import without_repeated_lines

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
LONG = "All rights reserved, see the licence file for details."


def plain(rows, least_chars=40, least_docs=5):
    held = defaultdict(list)
    for at, (doc, text) in enumerate(rows):
        for key in {line.strip(" \t\n\v\f\r").translate(LOWER) for line in (text or "").split("\n")}:
            if len(key) >= least_chars:
                held[key].append(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        own = [held.get(line.strip(" \t\n\v\f\r").translate(LOWER), []) for line in lines]
        kept = [line for line, docs in zip(lines, own) if len(docs) < least_docs or max(docs) == (-1 if doc is None else doc)]
        out.append((-1 if doc is None else doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def found(df):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in df.collect())


ROWS = ([(i, f"page {i}\n {LONG.upper() if i % 2 else LONG}\t\r\nown text {i}\n{LONG}") for i in range(12)]
        + [(20 + i, "four documents hold this line, which is too few to go") for i in range(4)]
        + [(30 + i, "ÄÖ" * 20) for i in range(5)] + [(40 + i, "ä" * 39) for i in range(6)]
        + [(50, "\n".join(["five times in one document is still only one document"] * 5))]
        + [(60 + i, "non-ASCII white space stays part of the line, as here ") for i in range(4)]
        + [(70, "non-ASCII white space stays part of the line, as here")]
        + [(None, LONG), (None, None), (80, ""), (81, "\n\n"), (82, "x" * 300_000 + "\n" + LONG), (82, LONG), (82, LONG)])


@pytest.mark.parametrize("bits", [1 << 26, 512])
def test_equals_a_plain_count_whatever_the_filter_size(make_docs, bits):
    """A filter of 512 bits is full, so that all lines are suspects."""
    got = found(without_repeated_lines(make_docs(ROWS).repartition(7), bits=bits))
    assert got == plain(ROWS)
    assert sum(r[2] for r in got) > 20


def test_limits_are_parameters(make_docs):
    rows = [(1, "ab\nc"), (2, "AB \nab"), (3, "c")]
    assert found(without_repeated_lines(make_docs(rows), least_chars=2, least_docs=2)) == plain(rows, 2, 2) == [
        (1, 2, 1, "c"), (2, 2, 0, "AB \nab"), (3, 1, 0, "c")]


def test_empty_table(make_docs):
    assert found(without_repeated_lines(make_docs(ROWS).where("false"))) == []
