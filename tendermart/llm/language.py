"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, linear in
the counts of hashed byte trigrams, tells the languages with that bit from the
others. A text gets the language whose codeword loses least against all bits, so
a few wrong bits do no harm; two codewords that lose about the same mark the text
as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendermart.llm.batches import in_small_batches
from tendermart.sources.tables import table_path

UNKNOWN = "und"
BUCKETS = 1 << 14
# Training texts per language: those with the smallest hash of their id.
SAMPLE_PER_LANGUAGE = 1500
# Tasks that count the sample of one language.
SAMPLE_PARTS = 8
# All distinct splits of the languages in two are used up to this many languages, else random ones.
EXHAUSTIVE_LANGUAGES = 7
RANDOM_BITS = 63
# Below this score the two nearest codewords are about as near.
AMBIGUOUS_BELOW = 0.6

# ASCII letters stay, all other ASCII counts as a gap between words; bytes of other letters stay.
_GAPS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed byte trigrams of the lower-cased text, but those of gaps only."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8").translate(_GAPS) + b" ", np.uint8).astype(np.uint32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    codes = codes[codes != 0x202020]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # (languages, bits) of -1 and 1
    weights: np.ndarray  # (trigram buckets, bits)

    @classmethod
    def from_counts(cls, counts: dict[str, np.ndarray]) -> "LanguageModel":
        """Fit every bit's log-odds from the trigram shares of the languages."""
        languages = sorted(counts)
        n = len(languages)
        if n <= EXHAUSTIVE_LANGUAGES:
            splits = np.arange(1, max(1, 1 << max(0, n - 1)))
            bits = (splits[None, :] >> np.arange(n)[:, None]) & 1
        else:
            order = np.argsort(np.random.default_rng(7).random((RANDOM_BITS, n)), axis=1)
            bits = (order < n // 2).T.astype(int)
        shares = np.array([counts[x] / max(1, counts[x].sum()) for x in languages]).reshape(n, BUCKETS)
        smooth = 1e-6
        one = (bits.T @ shares) / np.maximum(1, bits.sum(0))[:, None] + smooth
        zero = ((1 - bits).T @ shares) / np.maximum(1, (1 - bits).sum(0))[:, None] + smooth
        return cls(languages, 2 * bits - 1, np.log(one / zero).T)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; `und` and 0 without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = trigram_counts(text)
        margins = counts @ self.weights / np.sqrt(max(1, counts.sum()))
        losses = np.logaddexp(0, -self.codewords * margins).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_language_model(docs: DataFrame, usable: Column | bool = True,
                       sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages in `lang` from at most `sample` usable documents each.
    Rows without language, text or doc_id teach nothing; of rows with the same
    language and id one does. The sample has the smallest hashes of the ids. They lie
    in a range that the number of ids gives, so no task sorts a whole language. A few
    rows of trigram counts per language come back."""
    usable = usable if isinstance(usable, Column) else F.lit(usable)
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    place = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5
    ids = known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("ids"))
    near = known.select("lang", "doc_id", "text").join(F.broadcast(ids), "lang").where(place * F.col("ids") <= 2 * sample)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (near.groupBy("lang", "doc_id").agg(F.min("text").alias("text"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample))

    def count(texts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BUCKETS)
        for text in texts.sort_values("n")["text"]:
            counts = trigram_counts(text)
            total += counts / max(1, counts.sum())
        return pd.DataFrame({"lang": texts["lang"].iloc[:1], "part": texts["part"].iloc[:1], "counts": [total.tobytes()]})

    counted = chosen.withColumn("part", F.col("n") % SAMPLE_PARTS).groupBy("lang", "part").applyInPandas(
        count, "lang string, part int, counts binary")
    totals: dict[str, np.ndarray] = {}
    for row in sorted(counted.collect(), key=lambda row: (row.lang, row.part)):
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.counts)
    return LanguageModel.from_counts(totals)


def with_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, score and ambiguous from the whole text, replacing columns of those names."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return (in_small_batches(df).withColumn("_language", identify(F.col(text)))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
            .withColumn("ambiguous", F.col("score") < AMBIGUOUS_BELOW).drop("_language"))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that have a language, with it in `lang`; texts that are null or hold no letter go."""
    found = with_language(docs.select("*"), model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fifth of all documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out ones."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = fit_language_model(docs, ~held_out())
    return with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
