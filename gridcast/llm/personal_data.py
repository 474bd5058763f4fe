"""Personal data in text, found by weak supervision.

Patterns find candidate spans. Three labelers vote on each: the form of the
string, lists of known prefixes and domains, and the words before it. None is
reliable alone; expectation-maximisation over the counts of all vote patterns
estimates how far each can be trusted, and the resulting probabilities train a
span classifier that decides on candidates that no strict pattern covers.
Texts are read with DataFrame expressions only; the driver sees only counts of
vote patterns, whose number is bounded by the number of possible votes.
"""

from __future__ import annotations

from math import log, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import let, running, stored, table

LOCAL = "[A-Za-z0-9._%+-]"
#: Patterns that count by themselves. Possessive quantifiers keep long runs linear.
BASE_PATTERNS = {
    # A new address may begin right where the last one ended, else only at the start of a run.
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Forms that may be personal data, depending on the votes.
WEAK_PATTERNS = {
    "local_phone": r"(?<![0-9+.,/-])\(?0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = [*BASE_PATTERNS, *WEAK_PATTERNS]
#: Characters without which a pattern cannot match.
NEEDS = {"email": "@", "phone": "+", "ip": "."}

#: Prefixes and domains that speak for personal data, and reserved ones that speak against it.
KNOWN = {
    "email": r"@(?:gmail|outlook|hotmail|yahoo|icloud|proton|gmx|web|orange|free)\.",
    "ip": r"^(?!10\.|127\.|0\.|192\.168\.|255\.)[0-9]",
    "card": r"^(?:4|5[1-5]|3[47]|6011|65)",
    "phone": r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "iban": r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "local_phone": r"^\(?0[1-9]",
    "national_id": r"^(?!000|666|9)[0-9]",
}
RESERVED = r"@(?:[a-z0-9-]+\.)*example\.|^(?:10|127|0|255)\.|^192\.168\.|^(.)\1+$|^000"
FOR_CUES = r"(?i)\b(?:phone|tel|call|mobile|fax|e-?mail|contact|write to|card|visa|account|iban|ip|address|login|ssn|social security)\b[^A-Za-z]*$"
AGAINST_CUES = r"(?i)\b(?:version|isbn|issn|order|invoice|figure|table|section|page|part|serial|model|build)\b[^A-Za-z]*$"

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digit sum of a card number, every second digit doubled from the right, ends in 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, k: d.cast("int") * (1 + k % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, F.lit(9)).otherwise(F.lit(0))) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    size = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(size.between(12, 19), _luhn(_digits(match))).otherwise(F.lit(False))
    if kind == "phone":
        return size.between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches of one pattern with their place, in characters, and votes.

    The text between matches gives the places: each match begins after the
    gaps and matches before it.
    """
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def vote(yes: Column, no: Column) -> Column:
        return F.when(no, F.lit(-1)).when(yes, F.lit(1)).otherwise(F.lit(0))

    def span(pair: Column, end: Column) -> Column:
        match = pair["match"]
        before = F.right(pair["gap"], F.lit(40))
        valid = _valid(kind, match)
        distinct = F.size(F.array_distinct(F.split(_digits(match), "")))
        found = F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            end.alias("end"),
            vote(valid & (distinct >= 4), ~valid | (distinct == 1)).alias("form"),
            vote(match.rlike(KNOWN[kind]), match.rlike(RESERVED)).alias("lists"),
            vote(before.rlike(FOR_CUES), before.rlike(AGAINST_CUES)).alias("context"),
            F.least(F.lit(5), F.floor(F.length(match) / 6)).cast("int").alias("size"),
        )
        return F.when(valid, found) if kind in BASE_PATTERNS else found

    def placed(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["match"])), lambda a, b: a + b)
        return let(ends, lambda ends: F.array_compact(F.transform(pairs, lambda p, k: span(p, F.get(ends, k)))))

    fields = ["start", "rank", "end", "form", "lists", "context", "size"]
    none = F.array().cast(f"array<struct<{','.join(f + ':int' for f in fields)}>>")
    places = let(F.filter(pairs, lambda p: p["match"].isNotNull()), placed)
    some = text.rlike(pattern)
    return F.when(F.contains(text, F.lit(NEEDS[kind])) & some if kind in NEEDS else some, places).otherwise(none)


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: every candidate span of a document with its votes."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = [_matches(F.col("text"), kind, pattern) for kind, pattern in (BASE_PATTERNS | WEAK_PATTERNS).items()]
    return texts.select("doc_id", F.sort_array(F.concat(*found)).alias("found"))


def labeler_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with given votes is personal data.

    Expectation-maximisation of a model in which labelers vote independently
    given the truth. It starts from the majority vote. ``patterns`` holds the
    number of spans for each combination of votes.
    """
    belief = {votes: min(0.9, max(0.1, 0.5 + 0.2 * sum(votes))) for votes, _ in patterns}
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        weight = {True: sum(n * belief[v] for v, n in patterns), False: sum(n * (1 - belief[v]) for v, n in patterns)}
        chance = {}
        for k in range(len(patterns[0][0])):
            for value in (-1, 0, 1):
                for truth in (True, False):
                    mass = sum(n * (belief[v] if truth else 1 - belief[v]) for v, n in patterns if v[k] == value)
                    chance[k, value, truth] = (mass + 1) / (weight[truth] + 3)
        for votes in belief:
            yes, no = ((weight[t] + 1) / (total + 2) * prod(chance[k, v, t] for k, v in enumerate(votes)) for t in (True, False))
            belief[votes] = yes / (yes + no)
    return belief


def train_classifier(rows: list[tuple[int, int, tuple[int, ...], int]]) -> dict[tuple[str, int], float]:
    """Log-odds of each feature value, from (kind, size, votes, number of spans).

    A naive Bayes classifier whose labels are the probabilities that the
    labelers' estimated reliabilities give; ``("bias", 0)`` holds the prior.
    """
    by_votes: dict[tuple[int, ...], int] = {}
    for _, _, votes, n in rows:
        by_votes[votes] = by_votes.get(votes, 0) + n
    belief = labeler_reliability(list(by_votes.items()))
    mass: dict[tuple[str, int], list[float]] = {}
    for kind, size, votes, n in rows:
        features = [("bias", 0), ("rank", kind), ("size", size), *zip(("form", "lists", "context"), votes)]
        for feature in features:
            yes_no = mass.setdefault(feature, [1.0, 1.0])
            yes_no[0] += n * belief[votes]
            yes_no[1] += n * (1 - belief[votes])
    prior = log(mass["bias", 0][0] / mass["bias", 0][1]) if mass else 0.0
    return {f: prior if f[0] == "bias" else log(yes / no) - prior for f, (yes, no) in mass.items()}


def personal_spans(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (array with start, rank in KINDS, end and more) of every document.

    Spans of the base patterns always count. Other candidates count when they
    overlap none of these and the trained classifier gives them a probability
    of at least ``least``. Null and
    empty texts have no spans, repeated rows are reported one by one, no rows
    give no rows.
    """
    found = stored(candidate_spans(docs), "candidates")
    votes = ["form", "lists", "context"]
    counts = found.select(F.explode("found").alias("s")).groupBy("s.rank", "s.size", *[f"s.{v}" for v in votes]).count().collect()
    weights = train_classifier([(r["rank"], r["size"], tuple(r[v] for v in votes), r["count"]) for r in counts])

    def probable(span: Column) -> Column:
        score = F.lit(weights.get(("bias", 0), 0.0))
        for (name, value), weight in weights.items():
            if name != "bias":
                score += F.when(span[name] == value, F.lit(weight)).otherwise(F.lit(0.0))
        return score >= log(least / (1 - least))

    def sure(span: Column) -> Column:
        return span["rank"] < len(BASE_PATTERNS)

    # How far sure spans reach that begin no later, and where the next ones begin: found spans are in order of start.
    reach = running(F.transform("found", lambda s: F.when(sure(s), s["end"]).otherwise(F.lit(-1))), F.greatest)
    later = running(F.reverse(F.transform("found", lambda s: F.when(sure(s), s["start"]).otherwise(F.lit(2**31 - 1)))), F.least)

    def keep(bounds: Column) -> Column:
        def kept(span: Column, k: Column) -> Column:
            covered = (F.get(bounds["reach"], k) > span["start"]) | (F.get(bounds["later"], k) < span["end"])
            return sure(span) | (probable(span) & ~covered)

        return F.filter("found", kept)

    spans = let(F.struct(reach.alias("reach"), F.reverse(later).alias("later")), keep)
    return found.select("doc_id", spans.alias("spans"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds and where all spans lie."""
    found = personal_spans(table(spark, base, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter("spans.rank", F.lit(k).__eq__)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(BASE_PATTERNS)]
    base_spans = F.filter("spans", lambda s: s["rank"] < len(BASE_PATTERNS))
    return found.select("doc_id", *counts, F.sha2(joined(base_spans), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
