"""From raw documents to token ids: the stages of a training corpus.

Each stage reads what the one before has written. All but the last keep the columns
of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.llm import bpe, language, mixing, near_duplicates, personal_data
from tendermart.sources.tables import table_path
from tendermart.storage import Workspace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognised language, which goes into `lang`; those without text or letters go."""
    return language.keep_identified(docs, language.fit_language_model(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id."""
    return near_duplicates.drop_near_duplicates(docs, Workspace(spark, "near-duplicates"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    return personal_data.mask_personal_data(docs, Workspace(spark, "personal-data"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: documents repeated or left out so that each source has its share of the words."""
    return mixing.mixed_documents(docs, Workspace(spark, "mixing"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document, and whether they decode to its text again."""
    coded = bpe.encode_and_back(docs.select("doc_id", "source", "lang", "text"))
    ids = F.col("coded.token_ids")
    return coded.select("doc_id", "source", "lang", ids.alias("token_ids"), (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
                        (F.col("coded.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("round_trip"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`, each written as Parquet and read back."""
    workspace = Workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = workspace.write(f"stage-{number}", stage(spark, docs, sf_dir))
    return docs
