"""Personal data in texts, found by weak supervision.

Patterns propose spans: strict ones, which count in any case, and loose ones for
obfuscated or unusually written data. Labelers vote on each span: a rule on its
form, its shape, a gazetteer of words that announce such data, and the characters
around it. Nobody labels anything; expectation-maximisation estimates from the
votes how reliable each labeler is, and the spans' probabilities train the
classifier that decides on the loose ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.sources.tables import table_path
from tendermart.storage import Workspace

KINDS = ("email", "ip", "card", "phone")

# Strict patterns. Repetitions are possessive and a run is tried from its start only,
# so a long run costs one pass and no stack; the matches are the same.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Loose patterns: written-out addresses, IPv6, groups of digits, numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9-])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9-])",
}
# A text without this cannot match.
NEEDS = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]|:[0-9A-Fa-f]{1,4}:",
         "card": "[0-9]{4}|[0-9][ -][0-9]", "phone": r"[0-9]\)?[ -][0-9]|\+[0-9]"}

# Words that announce personal data, in the languages of the corpus.
GAZETTEER = {
    "email": "e-?mail|mail|contact|correo|kontakt|courriel|write to",
    "ip": "ip|host|server|client|login|address|adresse",
    "card": "card|visa|mastercard|amex|credit|karte|carte|tarjeta|konto|account",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|handy|appel|llame|whatsapp",
}
# Code points of context on either side of a span.
CONTEXT = 24
LABELERS = ("rule", "shape", "gazetteer", "isolated", "plain")
EM_ROUNDS = 40
# A scan cuts its array into blocks, and these into smaller ones. Adding to an array copies it and
# cutting one goes through it, so neither may be done very often on a long one.
SCAN_BLOCKS = (4096, 64)
# A candidate span with the votes on it.
SPAN = "struct<start:int,kind:int,end:int,loose:boolean,votes:array<int>,size:int>"
# Size classes of spans, four code points wide.
SIZES = 8


def _scan(items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a number at hand: `step(number, item)` gives the next number and what
    comes out for the item, of the SQL type `kind`."""
    def state(number: Column, found: Column) -> Column:
        return F.struct(number.alias("number"), found.alias("found"))

    def bound(column: Column, use: Callable[[Column], Column]) -> Column:
        """`use(column)`, with the column worked out once, however often it is used."""
        return F.transform(F.array(column), use)[0]

    def through(number: Column, items: Column, blocks: tuple[int, ...]) -> Column:
        if not blocks:
            def add(before: Column, item: Column) -> Column:
                after, found = step(before["number"], item)
                return state(after, F.array_append(before["found"], found))

            return F.aggregate(items, state(number, F.array().cast(f"array<{kind}>")), add)

        def add_part(before: Column, part: Column) -> Column:
            return bound(through(before["number"], part, blocks[1:]),
                         lambda done: state(done["number"], F.array_append(before["found"], done["found"])))

        parts = bound(items, lambda items: F.transform(
            F.sequence(F.lit(0), F.floor(F.size(items) / blocks[0])),
            lambda i: F.slice(items, (i * blocks[0] + 1).cast("int"), F.lit(blocks[0]))))
        done = F.aggregate(parts, state(number, F.array().cast(f"array<array<{kind}>>")), add_part)
        return bound(done, lambda done: state(done["number"], F.flatten(done["found"])))

    return through(first, items, SCAN_BLOCKS)["found"]


def _matches(text: Column, pattern: str, loose: bool) -> Column:
    """Spans (start, end, value, before, after) of all matches, left to right."""
    gaps, values = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.slice(gaps, 1, F.size(values)), F.zip_with(values, F.slice(gaps, 2, F.size(values)),
                       lambda value, after: F.struct(value.alias("value"), F.left(after, F.lit(1)).alias("after"))),
                       lambda gap, span: F.struct(F.length(gap).alias("skip"), F.length(span["value"]).alias("take"),
                                                  span["value"].alias("value"), span["after"].alias("after"),
                                                  F.right(gap, F.lit(CONTEXT)).alias("before")))

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        begin, end = at + part["skip"], at + part["skip"] + part["take"]
        return end, F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"),
                             part["before"].alias("before"), part["after"].alias("after"), F.lit(loose).alias("loose"))

    return _scan(parts, F.lit(0), place, "struct<start:int,end:int,value:string,before:string,after:string,loose:boolean>")


def _loose_apart(strict: Column, loose: Column) -> Column:
    """The loose spans that overlap no strict one. One scan looks at strict spans that start before
    each loose one, another from the end at those that start after it."""
    kind = f"struct<span:{SPAN},hit:boolean>"

    def forward(reached: Column, span: Column) -> tuple[Column, Column]:
        return (F.when(span["loose"], reached).otherwise(F.greatest(reached, span["end"])),
                F.struct(span.alias("span"), (reached > span["start"]).alias("hit")))

    def backward(begun: Column, item: Column) -> tuple[Column, Column]:
        span = item["span"]
        return (F.when(span["loose"], begun).otherwise(F.least(begun, span["start"])),
                F.struct(span.alias("span"), (item["hit"] | (begun < span["end"])).alias("hit")))

    seen = _scan(F.array_sort(F.concat(strict, loose)), F.lit(0), forward, kind)
    seen = _scan(F.reverse(seen), F.lit((1 << 31) - 1), backward, kind)
    return F.transform(F.filter(seen, lambda item: item["span"]["loose"] & ~item["hit"]), lambda item: item["span"])


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _holds_rule(kind: str, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(digits.between(12, 19), _luhn(value)).otherwise(F.lit(False))
    return digits.between(9, 15) if kind == "phone" else F.lit(True)


def _shaped(kind: str, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {"email": value.rlike(r"[A-Za-z]{2,}$"), "ip": ~value.rlike(r"(?:^|\.)0[0-9]"),
            "card": value.rlike("^[2-6]") & digits.between(13, 16), "phone": digits.between(10, 13)}[kind]


def _describe(number: int, kind: str, span: Column) -> Column:
    """A span with the votes of `LABELERS` in order and the size class of its text."""
    before, after, value = span["before"], span["after"], span["value"]
    votes = (~span["loose"], _shaped(kind, value), before.rlike(rf"(?i)\b(?:{GAZETTEER[kind]})\b"),
             before.rlike(r"(?:^|[\s(<:,;|])$") & after.rlike(r"^(?:$|[\s)>.,;:!?|])"),
             ~before.rlike(r"[=#$%/\\_\"'&*-]\s*$"))
    return F.struct(span["start"].alias("start"), F.lit(number).alias("kind"), span["end"].alias("end"),
                    span["loose"].alias("loose"), F.array(*(vote.cast("int") for vote in votes)).alias("votes"),
                    F.least(F.floor(F.length(value) / 4), F.lit(SIZES - 1)).cast("int").alias("size"))


def _proposed(value: Column, number: int, kind: str) -> tuple[Column, Column]:
    """The strict and the loose spans of one kind."""
    none = F.array().cast(f"array<{SPAN}>")
    ruled = F.filter(_matches(value, STRICT[kind], False), lambda span: _holds_rule(kind, span["value"]))
    strict, loose = (F.transform(spans, lambda span: _describe(number, kind, span))
                     for spans in (ruled, _matches(value, LOOSE[kind], True)))
    may = value.rlike(NEEDS[kind])
    return F.coalesce(F.when(may, strict), none), F.coalesce(F.when(may, loose), none)


def with_candidates(df: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Add `out`: all proposed spans of the whole text, by start and kind. A loose
    span that overlaps a strict one is left out; null and empty texts have none."""
    value = F.coalesce(F.col(text), F.lit(""))
    strict, loose = zip(*(_proposed(value, number, kind) for number, kind in enumerate(KINDS)))
    apart = F.when((F.size("_strict") == 0) | (F.size("_loose") == 0), F.col("_loose")).otherwise(
        _loose_apart(F.col("_strict"), F.col("_loose")))
    return (df.withColumns({"_strict": F.concat(*strict), "_loose": F.concat(*loose)})
            .withColumn(out, F.array_sort(F.concat("_strict", apart))).drop("_strict", "_loose"))


def _code(span: Column) -> Column:
    """One number for a span's kind, votes and size."""
    code = span["kind"] * SIZES + span["size"]
    for labeler in range(len(LABELERS)):
        code = code * 2 + span["votes"][labeler]
    return code


def _reliabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The probability that spans with these votes are personal data. Each labeler
    has a rate of votes on true and on false spans; both and the share of true spans
    are estimated in turns with the probabilities, which start from the majority."""
    probable = {votes: (sum(votes) + 0.5) / (len(votes) + 1) for votes in counts}
    total = sum(counts.values())
    for _ in range(EM_ROUNDS):
        true = sum(n * probable[votes] for votes, n in counts.items())
        rates = []
        for labeler in range(len(LABELERS)):
            yes = sum(n * probable[votes] for votes, n in counts.items() if votes[labeler])
            every = sum(n for votes, n in counts.items() if votes[labeler])
            rates.append(((yes + 1) / (true + 2), (every - yes + 1) / (total - true + 2)))
        for votes in counts:
            odds = math.log((true + 1) / (total - true + 1))
            for vote, (if_true, if_false) in zip(votes, rates):
                odds += math.log(if_true / if_false if vote else (1 - if_true) / (1 - if_false))
            probable[votes] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return probable


def train_classifier(spans: DataFrame, column: str = "spans") -> list[int]:
    """The codes of spans that count as personal data.

    Spark counts the spans by kind, votes and size: at most 4 * 32 * 8 rows, whatever
    the number of documents. Per kind, the votes' probabilities label the counts, and
    a naive Bayes classifier on votes and size is trained on them.
    """
    span = F.explode(column).alias("span")
    table = (spans.select(span).groupBy("span.kind", "span.votes", "span.size").agg(F.count("*").alias("n")).collect())
    accepted = []
    for kind in range(len(KINDS)):
        rows = [(tuple(row.votes), row["size"], row.n) for row in table if row.kind == kind]
        counts: dict[tuple[int, ...], int] = {}
        for votes, _, n in rows:
            counts[votes] = counts.get(votes, 0) + n
        probable = _reliabilities(counts)
        weight: dict[tuple[int, int], list[float]] = {}
        prior = [1.0, 1.0]
        for votes, size, n in rows:
            shares = (n * (1 - probable[votes]), n * probable[votes])
            for feature in (*enumerate(votes), (len(votes), size)):
                for side in (0, 1):
                    weight.setdefault(feature, [1.0, 1.0])[side] += shares[side]
            prior = [prior[0] + shares[0], prior[1] + shares[1]]
        for votes, size, _ in rows:
            odds = math.log(prior[1] / prior[0])
            for feature in (*enumerate(votes), (len(votes), size)):
                false, true = weight[feature]
                odds += math.log(true / prior[1]) - math.log(false / prior[0])
            if odds > 0:
                code = kind * SIZES + size
                for vote in votes:
                    code = code * 2 + vote
                accepted.append(code)
    return sorted(accepted)


def decided(spans: Column | str, accepted: list[int]) -> Column:
    """The strict spans and those that the classifier accepts."""
    codes = F.lit(accepted).cast("array<int>")
    return F.filter(spans, lambda span: ~span["loose"] | F.array_contains(codes, _code(span)))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of spans that
    overlap, the first names the kind and all are covered."""

    def merge(merged: Column, span: Column) -> Column:
        last = F.element_at(merged, -1)
        part = F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
                         last["kind"].alias("kind"))
        return (F.when(F.size(merged) == 0, F.array(part))
                .when(span["start"] < last["end"], F.array_append(F.slice(merged, 1, F.size(merged) - 1), wider))
                .otherwise(F.array_append(merged, part)))

    merged = F.aggregate(spans, F.array().cast("array<struct<start:int,end:int,kind:int>>"), merge)
    ends = F.concat(F.array(F.lit(0)), F.transform(merged, lambda span: span["end"]))
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    pieces = F.zip_with(merged, F.slice(ends, 1, F.size(merged)), lambda span, at: F.concat(
        F.substring(text, at + 1, span["start"] - at), F.element_at(names, span["kind"] + 1)))
    tail = F.substring(text, F.element_at(ends, -1) + 1, F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(pieces, ""), tail))


def mask_personal_data(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """`docs` with all personal data in `text` masked and `n_chars` counted anew."""
    found = with_candidates(docs.select("text"))
    accepted = train_classifier(workspace.write("spans", found.where(F.size("spans") > 0).select("spans")))
    masked = with_candidates(docs, out="_spans").withColumn("text", mask(F.col("text"), decided("_spans", accepted)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.element_at(names, span["kind"] + 1), span["start"], span["end"])), ",")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict spans, and
    the list of all spans with those that the classifier adds."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    found = Workspace(spark, "personal-data").write("spans", with_candidates(docs).drop("text"))
    accepted = train_classifier(found)
    strict = F.filter("spans", lambda span: ~span["loose"])
    kinds = F.transform("strict", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
              for number, kind in enumerate(KINDS)]
    return found.withColumn("strict", strict).select(
        "doc_id", *counts, F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"),
        _listed(decided("spans", accepted)).alias("spans"))
