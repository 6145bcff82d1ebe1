"""Personal data found by weak supervision, in built-in functions only.

Patterns propose candidate spans. Where a greedy pattern has run two values
together ("+1 (212) 555-0100 4111111111111111") and fails its own check, stricter
forms propose the values inside it, from every group of digits on. Ways of writing
that the plain patterns don't know are proposed too: "ann (at) example.org",
"10[.]0[.]0[.]7", IPv6 addresses, card numbers with other separators, and phone
numbers without a country code. Four labelers then vote on every candidate,
each for, against or not at all: the value's form, its check digits or ranges, a
gazetteer of known prefixes and domains, and the characters and words around it
in English, French, German and Spanish.
Expectation-maximisation estimates how reliable each labeler is without any
labelled text, and its probabilities train a logistic regression on the votes and
the candidate's shape, which decides on the proposed values.

Values that pass the plain patterns and checks are always reported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.functions.checks import evaluate_once
from reelstream.llm.storage import saved, table

KINDS = ("email", "ip", "card", "phone")

# Plain patterns. Possessive repeats and the conditions on the character before a match change no
# match; they keep the search linear in long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Forms of single values, looked for inside matches that fail their check.
FORMS = {
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
}
# Other ways to write a value, looked for everywhere. What the signs around "at" and "dot" stand for is put back before the votes.
AT = r"\x20?[\[({<]\x20?(?i:at|arroba|arobase|@)\x20?[\])}>]\x20?"
DOT = r"\x20?[\[({<]\x20?(?i:dot|punkt|point|punto|\.)\x20?[\])}>]\x20?"
HEX = "[0-9A-Fa-f]{1,4}"
# Address ranges in use: global (2000 to 3fff), private and link-local (fc00 to febf).
IPV6 = rf"(?=[23][0-9A-Fa-f]{{3}}:|[Ff][CcDdEe][0-9A-Fa-f]{{2}}:)(?:(?:{HEX}:){{7}}{HEX}|(?!(?:[0-9A-Fa-f]*:){{8}})(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})"
NATIONAL = (r"(?:\(0?[1-9][0-9]{1,3}\)[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}|[2-9][0-9]{2}([\x20.-])[2-9][0-9]{2}\1[0-9]{4}"
            r"|0[1-9](?:[\x20.-][0-9]{2}){4}|0[1-9][0-9]{1,3}[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,4})")
OTHER_FORMS = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:{AT}|@)[A-Za-z0-9-]++(?:(?:\.|{DOT})[A-Za-z0-9-]++)++",
    "ip": rf"(?<![0-9A-Za-z:.])(?:[0-9]{{1,3}}(?:(?:\.|{DOT})[0-9]{{1,3}}){{3}}|{IPV6})(?![0-9A-Za-z:]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}([./_\u00a0\u2009\u2010-\u2013]|\x20{2,3}|\x20-\x20)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "phone": rf"(?<![0-9A-Za-z+/.-]){NATIONAL}(?![0-9A-Za-z]|[./-][0-9])",
}
# How far the search for forms moves on after a find: the next one may begin at the next group of digits.
FIRST_DIGITS = r"\+?+[0-9]++"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
WELL_FORMED = {
    "email": r"^[A-Za-z0-9](?:[A-Za-z0-9_%+-]|\.(?!\.))*@(?:[A-Za-z0-9][A-Za-z0-9-]*\.)+[A-Za-z]{2,}$",
    "ip": r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$|^" + IPV6 + "$",
    "card": "^(?:" + FORMS["card"] + ")$",
    "phone": "^(?:" + NATIONAL + "|" + FORMS["phone"] + ")$",
}
# Public top-level domains in common use, issuer prefixes of payment cards, and country calling codes or the digits that begin an area code.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|es|it|nl|pl|pt|ch|at|be|se|no|dk|fi|us|ca|au|in|jp|cn|br|ru)$",
    "ip": r"^(?!0\.|127\.|22[4-9]\.|23[0-9]\.|24[0-9]\.|25[0-5]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[0-9]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})|^\(?(?:0[1-9]|[2-9])",
}
# Words near a value that speak for its kind, and words right before a number that name another kind of number.
CUES = {
    "email": "e-?mail|mail|contact|write|courriel|écri[a-z]+|kontakt|schreib[a-z]*|correo|contacto|escrib[a-z]+",
    "ip": "ip|host|server|address|from|serveur|hôte|adresse|rechner|servidor|dirección",
    "card": "card|visa|credit|payment|carte|crédit|paiement|karte|kreditkarte|zahlung|tarjeta|crédito|pago",
    "phone": "phone|call|tel|mobile|fax|téléphone|tél|appel[a-z]*|telefon|anruf[a-z]*|handy|teléfono|llam[a-z]+|móvil",
}
OTHER_NUMBERS = ("isbn|issn|version|serial|order|invoice|part|item|commande|facture|article|série|bestellung|rechnung|artikel|"
                 "pedido|factura|artículo|serie")
FOR, AGAINST, SILENT = 1, 0, 2
LABELERS = ("form", "check", "gazetteer", "context")
ROUNDS = 50


def _by_kind(rules: dict[str, Column], otherwise: Column) -> Column:
    out = otherwise
    for kind, rule in rules.items():
        out = F.when(F.col("kind") == kind, rule).otherwise(out)
    return out


def _vote(condition: Column) -> Column:
    return F.when(condition, FOR).otherwise(AGAINST)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches, or one group of each, and of the text before, between and after them: length, end and beginning."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(
        F.char_length(g).alias("n"), F.right(g, F.lit(30)).alias("tail"), F.left(g, F.lit(2)).alias("head")))
    return F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"), gaps.alias("gaps"))


def _word(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})"


def _located(df: DataFrame, found: str, within: Sequence[str], passed: str = "") -> DataFrame:
    """One row for each match in the column ``found``: at (code points before it), value, tail, head.

    ``within`` identifies the text that was searched. Where values can overlap,
    the pattern ``passed`` gives the part of a value that its match took up.
    """
    n = F.size(f"{found}.values")
    rows = df.where(n > 0).select(*[c for c in df.columns if c != found], F.posexplode(F.arrays_zip(
        F.col(f"{found}.values").alias("value"), F.slice(f"{found}.gaps", F.lit(1), n).alias("before"),
        F.slice(f"{found}.gaps", F.lit(2), n).alias("after"))).alias("i", "m"))
    up_to = Window.partitionBy(*within).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    length = F.char_length(F.regexp_extract("m.value", passed, 0) if passed else "m.value")
    at = F.sum(F.col("m.before.n") + length).over(up_to) - length
    return rows.select(*[c for c in rows.columns if c != "m"], at.alias("at"), F.col("m.value").alias("value"),
                       F.col("m.before.tail").alias("tail"), F.col("m.after.head").alias("head"))


def _checked(df: DataFrame) -> DataFrame:
    """Add digits and ``ok``: whether the value passes its kind's plain check."""
    df = df.withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
    n = F.length("digits")
    return evaluate_once(df, ok=_by_kind({
        "ip": F.col("value").rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$|:"), "phone": n.between(9, 15),
        "card": F.when(n.between(13, 19), passes_luhn(F.col("digits"))).otherwise(False)}, F.lit(True)))


def search(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each row of ``docs``: row (its number), key, and the matches of each plain pattern and other form.

    Texts without a sign that a pattern needs aren't searched for it.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    needs = {"email": whole.contains("@"), "ip": whole.contains("."), "card": whole.rlike("[0-9]"), "phone": whole.contains("+")}
    searches = [(kind, False, pattern, needs[kind]) for kind, pattern in PATTERNS.items()]
    searches += [(kind, True, pattern, whole.rlike(pattern)) for kind, pattern in OTHER_FORMS.items()]
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(other).alias("other"), _found(F.when(needed, whole).otherwise(""), pattern).alias("found"))
        for kind, other, pattern, needed in searches]).alias("kinds")), "personal-data")


def _free(matches: DataFrame) -> DataFrame:
    """Other forms that can be proposed.

    They pass their check, don't follow a word that names another kind of number,
    and overlap no plain match that is reported or searched for values inside.
    """
    taken = ~F.col("other") & (F.col("ok") | (F.length("digits") >= 13))
    start, end = F.col("at"), F.col("at") + F.col("length")
    place = Window.partitionBy("row", "kind")
    named = F.col("tail").rlike(_word(OTHER_NUMBERS) + r"[^\p{L}0-9]{0,3}$")
    rows = matches.where(taken | (F.col("other") & F.col("ok") & ~named)).select(
        "*", F.max(F.when(taken, end)).over(place.orderBy("at")).alias("last_end"),
        F.min(F.when(taken, start)).over(place.orderBy(F.desc("at"))).alias("next_start"))
    return rows.where(F.col("other") & (F.coalesce("last_end", start) <= start) & (F.coalesce("next_start", end) >= end)).drop("last_end", "next_start")


def candidates(searched: DataFrame) -> DataFrame:
    """Candidate spans with the labelers' votes, from the result of ``search``.

    ``outer`` numbers the plain match that a span is or lies in; other forms have
    negative numbers. Values inside a failed match and other forms are ``proposed``
    when they pass the check; those inside one match can overlap.
    """
    matches = _located(searched.select("row", F.explode("kinds").alias("k")).select("row", "k.kind", "k.other", "k.found"),
                       "found", ["row", "kind", "other"]).withColumn("length", F.char_length("value"))
    usual = _by_kind({"email": F.regexp_replace(F.regexp_replace("value", AT, "@"), DOT, "."), "ip": F.regexp_replace("value", DOT, "."),
                      "card": F.regexp_replace("value", "[^0-9]+", " ")}, F.col("value"))
    matches = _checked(matches.withColumn("value", F.when(F.col("other"), usual).otherwise(F.col("value"))))
    columns = ["row", "kind", "outer", "at", "length", "value", "tail", "head", "digits", "ok"]
    plain = matches.where(~F.col("other")).withColumn("outer", F.col("i")).select(*columns, F.col("ok").alias("plain"), F.lit(False).alias("proposed"))
    other = _free(matches).withColumn("outer", -1 - F.col("i")).select(*columns, F.lit(False).alias("plain"), F.lit(True).alias("proposed"))
    inner = plain.where(~F.col("ok") & (F.length("digits") >= 13)).select(
        "row", "kind", "outer", F.col("at").alias("from"), F.col("tail").alias("outer_tail"),
        _by_kind({k: _found(F.col("value"), f"(?=({p})){FIRST_DIGITS}", 1) for k, p in FORMS.items()}, F.lit(None)).alias("found"))
    inner = _checked(_located(inner, "found", ["row", "kind", "outer"], FIRST_DIGITS)).where("ok").select(
        "row", "kind", "outer", (F.col("from") + F.col("at")).alias("at"), F.char_length("value").alias("length"), "value",
        F.concat("outer_tail", "tail").alias("tail"), "head", "digits", "ok", F.lit(False).alias("plain"), F.lit(True).alias("proposed"))
    spans = plain.unionByName(inner).unionByName(other)
    glued = F.col("tail").rlike(r"[A-Za-z0-9_=\"'/#]$") | F.col("head").rlike(r"^[A-Za-z0-9_]")
    return spans.select(
        "row", "kind", "outer", "at", "length", F.length("digits").alias("n_digits"), "plain", "proposed",
        _vote(_by_kind({k: F.col("value").rlike(p) for k, p in WELL_FORMED.items()}, F.lit(False))).alias("form"),
        F.when(F.col("kind") == "email", SILENT).otherwise(_vote(F.col("ok"))).alias("check"),
        _vote(_by_kind({k: F.col("value").rlike(p) for k, p in GAZETTEER.items()}, F.lit(False))).alias("gazetteer"),
        F.when(_by_kind({k: F.col("tail").rlike(_word(p)) for k, p in CUES.items()}, F.lit(False)), FOR)
        .when(glued, AGAINST).otherwise(SILENT).alias("context"))


def estimate(patterns: Sequence[tuple[str, tuple[int, ...], int]]) -> dict[tuple[str, tuple[int, ...]], float]:
    """Probability that a candidate is personal data, for each (kind, votes) pattern and its count.

    Labelers vote independently given the truth. Each has one table of vote
    frequencies for true and one for false candidates; each kind has its own
    share of true ones. The start is the share of votes in favour.
    """
    belief = {(k, v): (v.count(FOR) + 0.5) / (v.count(FOR) + v.count(AGAINST) + 1) for k, v, _ in patterns}
    for _ in range(ROUNDS):
        share = {k: [1.0, 1.0] for k, _, _ in patterns}
        tables = [[[0.1] * 3 for _ in LABELERS] for _ in (0, 1)]
        for k, v, n in patterns:
            for truth, weight in ((1, belief[k, v] * n), (0, (1 - belief[k, v]) * n)):
                share[k][truth] += weight
                for labeler, vote in enumerate(v):
                    tables[truth][labeler][vote] += weight
        for k, v, _ in patterns:
            odds = math.log(share[k][1] / share[k][0])
            for labeler, vote in enumerate(v):
                odds += math.log(tables[1][labeler][vote] / sum(tables[1][labeler]))
                odds -= math.log(tables[0][labeler][vote] / sum(tables[0][labeler]))
            belief[k, v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def _features(spans: DataFrame) -> DataFrame:
    flags = [(F.col(c) == vote).cast("double").alias(f"{c}_{vote}") for c in LABELERS for vote in (FOR, AGAINST)]
    kinds = [(F.col("kind") == k).cast("double").alias(f"is_{k}") for k in KINDS]
    shape = [(F.least("n_digits", F.lit(30)) / 10.0).alias("digits_10"), (F.least("length", F.lit(60)) / 10.0).alias("length_10")]
    added = spans.select("*", *flags, *kinds, *shape)
    return VectorAssembler(inputCols=added.columns[len(spans.columns):], outputCol="features").transform(added)


def span_probability(spans: DataFrame) -> DataFrame:
    """Add ``probability``: the span classifier's, trained on the labelers' combined votes.

    The driver reads one count for each vote pattern: at most 81 for each kind.
    """
    counts = spans.groupBy("kind", *LABELERS).count().collect()
    belief = estimate(sorted((r.kind, tuple(r[c] for c in LABELERS), r["count"]) for r in counts))
    if not belief:
        return spans.withColumn("probability", F.lit(0.0))
    known = F.create_map(*[F.lit(x) for (k, v), p in belief.items() for x in (k + "".join(map(str, v)), p)])
    shapes = (spans.withColumn("n_digits", F.least("n_digits", F.lit(30))).withColumn("length", F.least("length", F.lit(60)))
              .groupBy("kind", "n_digits", "length", *LABELERS).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("belief", known[F.concat("kind", *LABELERS)]))
    rows = shapes.select("*", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("belief")).alias("weight")),
                                                F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("belief"))).alias("weight"))))
                         .alias("y")).select("*", "y.label", "y.weight")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=25).fit(saved(_features(rows).select("features", "label", "weight"), "personal-data"))
    weights = zip(_features(spans.limit(0)).columns[len(spans.columns):-1], model.coefficients)
    scored = _features(spans).withColumn("odds", sum((F.col(c) * float(w) for c, w in weights), F.lit(float(model.intercept))))
    return scored.select(*spans.columns, (1 / (1 + F.exp(-F.col("odds")))).alias("probability"))


def _apart(spans: Column) -> Column:
    """Spans without those that overlap an earlier one in the array."""
    return F.aggregate(spans, F.slice(spans, 1, 0), lambda kept, s: F.when(
        F.exists(kept, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])), kept).otherwise(F.array_append(kept, s)))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """For each row of ``docs``: key and ``spans``, an array of (rank of the kind, start, end, kind, plain).

    Positions count code points; the end is exclusive. Spans of a kind don't
    overlap; the most probable ones stay, then the first. ``plain`` marks those that pass the plain pattern and check; others
    have a probability of at least ``least``. Null and empty texts have none.
    """
    rows = search(docs, key, text)
    spans = span_probability(saved(candidates(rows), "personal-data"))
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    likely = spans.where(F.col("plain") | (F.col("proposed") & (F.col("probability") >= least))).repartition("row")
    apart = likely.groupBy("row", "kind", "outer").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("probability")).alias("doubt"), F.col("at").alias("start"), (F.col("at") + F.col("length")).alias("end"), "plain"))).alias("spans"))
    kept = apart.select("row", "kind", F.explode(_apart(F.col("spans"))).alias("s")).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "s.start", "s.end", "kind", "s.plain"))).alias("spans"))
    return rows.select("row", "key").join(kept, "row", "left").select(
        F.col("key").alias(key), F.coalesce("spans", F.array().cast(kept.schema["spans"].dataType)).alias("spans"))


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the plain finds in every document, a digest of them, and all spans."""
    found = personal_data(table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_spelled(plain), 256).alias("base_sha256"), _spelled(F.col("spans")).alias("spans"))
