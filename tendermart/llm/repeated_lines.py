"""Removal of lines that many documents share, such as menus, notices and signatures.

Lines are exploded, and their keys are hashed and counted by document. A line over the
threshold stays in one document only. Texts are put together again from the positions of the
lines that stay, so hashes and positions are shuffled for the counts, and each text only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.sources.tables import table_path
from tendermart.storage import Workspace

MIN_DOCUMENTS = 3
MIN_CHARS = 20

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines the same: their text without outer white space, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def drop_repeated_lines(docs: DataFrame, workspace: Workspace, min_documents: int = MIN_DOCUMENTS,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """(document, text, n_lines, n_dropped) for each row of `docs` (doc_id, text, ...).

    `document` is the whole row as it came, so its columns may have any names. A line whose
    key has at least `min_chars` characters and is found in at least `min_documents` documents
    is dropped everywhere but in the document with the largest doc_id, which keeps all its
    copies. A null or empty text is one empty line, and comes back as an empty text. Rows with
    one doc_id are one document; those without a doc_id are one too, before all others.
    """
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    text = F.coalesce("text", F.lit(""))
    # Equal rows have the same lines to drop; rows that differ in text do not.
    version = F.xxhash64(text)
    key = line_key(F.col("line"))
    lines = (docs.select(owner.alias("owner"), version.alias("version"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
             .where(F.length(key) >= min_chars)
             # Two hashes with different seeds: 128 bits keep different lines apart at any size.
             .select("owner", "version", "at", F.xxhash64(F.lit(1), key).alias("h1"), F.xxhash64(F.lit(2), key).alias("h2")))
    repeated = (lines.groupBy("h1", "h2").agg(F.count_distinct("owner").alias("documents"), F.max("owner").alias("keeper"))
                .where(F.col("documents") >= min_documents).drop("documents"))
    # Written, so that the join shuffles both sides itself and can split the rows of a very common line.
    repeated = workspace.write("repeated", repeated)
    dropped = (lines.join(repeated, ["h1", "h2"]).where("owner <> keeper").groupBy("owner", "version")
               .agg(F.collect_set("at").alias("dropped")))
    rows = docs.select(F.struct("*").alias("document"), owner.alias("owner"), version.alias("version"), text.alias("text"))
    rows = rows.join(dropped, ["owner", "version"], "left")
    # The lines are bound once in a lambda; as a plain column they would be split anew for each position.
    kept = F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")), lambda at: F.get(lines, at)), "\n"))
    return rows.select("document", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept[0]).alias("text"),
                       (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                       F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))


def repeated_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines found and dropped in every document, with a digest of the text that stays."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    found = drop_repeated_lines(docs, Workspace(spark, "repeated-lines"))
    return found.select("document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# Reference SQL of `repeated_lines_report` (DuckDB dialect).
REPEATED_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, generate_subscripts(l, 1) AS pos, unnest(l) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k FROM lines
), repeated AS (
  SELECT k, max(doc_id) AS keeper FROM keyed WHERE length(k) >= 20 GROUP BY k HAVING count(DISTINCT doc_id) >= 3
), marked AS (
  SELECT doc_id, pos, line, coalesce(doc_id <> keeper, false) AS gone FROM keyed LEFT JOIN repeated USING (k)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
