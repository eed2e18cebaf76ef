"""Entity resolution for buyers and suppliers, expressed as joins.

A mention (a buyer of a process, or a supplier of an award) identifies a
party by up to three keys, strongest first: (country, tax id), (country,
source system, source id) and (country, normalised name). It probes the
entity registry with its strongest non-blank key only; a miss does not
fall through to a weaker key.

Unmatched mentions create entities. Creation is order-dependent: with
mentions in (record, award, party) order,

1. the first mention of each probe key is taken, and dropped if the key
   is already registered;
2. every remaining tax-id mention creates an entity;
3. a remaining source-id mention creates one unless an earlier creator of
   step 2 holds that source key;
4. a remaining name mention creates one unless an earlier creator of steps
   2 or 3 holds that name key.

A created entity is registered under all keys of its creating mention; the
newest entity wins a shared key. Every mention then joins the registry on
its probe key. Each step is an aggregate or an equi-join on a key, so the
work is spread by key; the final mention join is skew-prone for hot
parties and relies on adaptive skew-join splitting rather than broadcasts,
since the registry grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tendermart.functions.columns import clean_text, collapse_ws, entity_id, may_need_composing, normalise_name
from tendermart.operators.common import Keep, not_kept

TIERS = ("tax", "source", "name")


def _key_cols(country: Column, system: Column, tax: Column, source: Column, name: Column) -> list[Column]:
    return [
        F.when(tax.isNotNull(), F.concat_ws("|", country, tax)).alias("tax_key"),
        F.when(source.isNotNull(), F.concat_ws("|", country, system, source)).alias("source_key_"),
        F.when(name.isNotNull(), F.concat_ws("|", country, name)).alias("name_key"),
    ]


def mentions_from(df: DataFrame, tax: str, source: str, name: str, order: list[str],
                  extra: list[str] = (), named: Callable[[Column], Column] = normalise_name) -> DataFrame:
    """Normalise raw party mentions: text trimmed, names NFC with white space
    collapsed (by `named`), all-blank mentions dropped; adds the three keys, the probe
    tier and key, and the mention order `ord`."""
    m = df.select(
        *[c for c in df.columns if c not in (tax, source, name)],
        clean_text(tax).alias("tax_id"),
        clean_text(source).alias("source_id"),
        named(F.col(name)).alias("name_normalised"),
    ).where(F.col("tax_id").isNotNull() | F.col("source_id").isNotNull() | F.col("name_normalised").isNotNull())
    m = m.select("*", *_key_cols(F.col("country_code"), F.col("source_system"), F.col("tax_id"),
                                 F.col("source_id"), F.col("name_normalised")))
    tier = (F.when(F.col("tax_key").isNotNull(), F.lit("tax"))
            .when(F.col("source_key_").isNotNull(), F.lit("source")).otherwise(F.lit("name")))
    probe = F.coalesce("tax_key", "source_key_", "name_key")
    return m.withColumn("tier", tier).withColumn("probe_key", probe).withColumn(
        "ord", F.struct(*[F.col(c) for c in order]))


def registry_from_known(known: DataFrame, kind: str) -> DataFrame:
    """Existing entities of one kind, unpivoted to (tier, key) rows with the
    rank that decides the newest holder of a key."""
    k = known.where(F.col("entity_kind") == kind).select(
        "entity_id", "country_code", "source_system",
        clean_text("tax_id").alias("tax_id"), clean_text("source_id").alias("source_id"),
        clean_text("name_normalised").alias("name_normalised"),
        F.col("supplier_type") if "supplier_type" in known.columns else F.lit(None).cast("string").alias("supplier_type"),
        F.struct(F.lit(0).alias("is_new"), F.col("created_run").cast("long").alias("r1"),
                 F.col("created_pos").cast("long").alias("r2")).alias("rank"),
    )
    k = k.select("*", *_key_cols(F.col("country_code"), F.col("source_system"), F.col("tax_id"),
                                 F.col("source_id"), F.col("name_normalised")))
    return k.select(
        F.col("entity_id"),
        F.col("entity_id").cast("string").alias("entity_key"),
        F.lit(False).alias("created"),
        "country_code", "source_system", "tax_id", "source_id", "name_normalised", "supplier_type", "rank",
        F.explode(F.array(
            F.struct(F.lit("tax").alias("tier"), F.col("tax_key").alias("key")),
            F.struct(F.lit("source").alias("tier"), F.col("source_key_").alias("key")),
            F.struct(F.lit("name").alias("tier"), F.col("name_key").alias("key")),
        )).alias("k"),
    ).where(F.col("k.key").isNotNull()).select("*", "k.tier", "k.key").drop("k")


@dataclass
class Resolution:
    mentions: DataFrame   # every mention with entity_id, entity_key, created
    entities: DataFrame   # new entities (one row each)
    registry: DataFrame   # (tier, key) -> newest entity


def resolve(mentions: DataFrame, known_registry: DataFrame, carry: list[str] = (), keep: Keep = not_kept) -> Resolution:
    """Resolve mentions (from `mentions_from`) against an existing registry
    (from `registry_from_known`), creating entities as described in the
    module docstring. `carry` names mention attributes stored on a created
    entity (such as supplier_type). The mentions and the first one of each key are read several
    times, so `keep` should write them."""
    mentions = keep("named", mentions)
    attrs = ["country_code", "source_system", "tax_id", "source_id", "name_normalised", "tax_key",
             "source_key_", "name_key", "ord", *carry]
    first = keep("first", mentions.groupBy("tier", "probe_key").agg(F.min_by(F.struct(*attrs), "ord").alias("m")).select(
        "tier", "probe_key", "m.*"))
    reg_keys = known_registry.select("tier", F.col("key").alias("probe_key")).distinct()
    remaining = first.join(reg_keys, ["tier", "probe_key"], "left_anti")
    tax_creators = remaining.where(F.col("tier") == "tax")
    src_blockers = tax_creators.where(F.col("source_key_").isNotNull()).groupBy(
        F.col("source_key_").alias("probe_key")).agg(F.min("ord").alias("blk"))
    src_creators = remaining.where(F.col("tier") == "source").join(src_blockers, "probe_key", "left").where(
        F.col("blk").isNull() | ~(F.col("blk") < F.col("ord"))).drop("blk")
    name_blockers = (tax_creators.select("name_key", "ord").unionByName(src_creators.select("name_key", "ord"))
                     .where(F.col("name_key").isNotNull())
                     .groupBy(F.col("name_key").alias("probe_key")).agg(F.min("ord").alias("blk")))
    name_creators = remaining.where(F.col("tier") == "name").join(name_blockers, "probe_key", "left").where(
        F.col("blk").isNull() | ~(F.col("blk") < F.col("ord"))).drop("blk")
    creators = tax_creators.unionByName(src_creators).unionByName(name_creators)
    entities = creators.select(
        entity_id(F.col("tier"), F.col("probe_key")).alias("entity_id"),
        F.concat(F.col("tier"), F.lit(":"), F.col("probe_key")).alias("entity_key"),
        F.lit(True).alias("created"),
        "country_code", "source_system", "tax_id", "source_id", "name_normalised",
        *[F.col(c) for c in carry],
        F.struct(F.lit(1).alias("is_new"), F.col("ord")).alias("_rank_new"),
        "tax_key", "source_key_", "name_key",
    )
    new_reg = entities.select(
        "entity_id", "entity_key", "created", "_rank_new",
        F.explode(F.array(
            F.struct(F.lit("tax").alias("tier"), F.col("tax_key").alias("key")),
            F.struct(F.lit("source").alias("tier"), F.col("source_key_").alias("key")),
            F.struct(F.lit("name").alias("tier"), F.col("name_key").alias("key")),
        )).alias("k"),
    ).where(F.col("k.key").isNotNull()).select("entity_id", "entity_key", "created", "_rank_new", "k.tier",
                                                "k.key")
    # Newest holder per key: any new entity beats every existing one; among
    # new ones the later creator wins; among existing ones the later run/pos.
    old_best = known_registry.groupBy("tier", "key").agg(
        F.max_by(F.struct("entity_id", "entity_key", "created"), "rank").alias("e"))
    new_best = new_reg.groupBy("tier", "key").agg(
        F.max_by(F.struct("entity_id", "entity_key", "created"), "_rank_new").alias("n"))
    registry = old_best.join(new_best, ["tier", "key"], "full").select(
        "tier", "key", F.coalesce(F.col("n"), F.col("e")).alias("x")).select(
        "tier", "key", "x.entity_id", "x.entity_key", "x.created")
    resolved = mentions.join(
        registry.withColumnRenamed("key", "probe_key"), ["tier", "probe_key"], "left")
    return Resolution(mentions=resolved, entities=entities.drop("_rank_new", "tax_key", "source_key_", "name_key"),
                      registry=registry)


def buyer_mentions(buyers: DataFrame) -> DataFrame:
    """Buyer mentions of canonical candidates, in (record, party) order."""
    return mentions_from(buyers, "buyer_tax_id", "buyer_id_source", "buyer_name",
                         ["period", "_cord", "buyer_pos"])


def supplier_mentions(award_suppliers: DataFrame) -> DataFrame:
    """Supplier mentions of canonical awards, in (record, award, party)
    order. There is one per award or more, and few names need composing, so the other rows do not pass through Python."""
    columns = ("supplier_tax_id", "supplier_id_source", "supplier_name", ["period", "_cord", "award_pos", "supplier_pos"])
    odd = may_need_composing("supplier_name")
    return mentions_from(award_suppliers.where(~odd), *columns, named=collapse_ws).unionByName(
        mentions_from(award_suppliers.where(odd), *columns))


def backfill_names(resolved_mentions: DataFrame, known: DataFrame, kind: str, new_entities: DataFrame) -> DataFrame:
    """For each entity a mention resolved to: its name, or when it has none,
    the normalised name of the first mention (mention order) that has one."""
    first_named = resolved_mentions.where(F.col("name_normalised").isNotNull()).groupBy("entity_key").agg(
        F.min_by("name_normalised", "ord").alias("mention_name"))
    touched = resolved_mentions.select("entity_key").where(F.col("entity_key").isNotNull()).distinct()
    own = known.where(F.col("entity_kind") == kind).select(
        F.col("entity_id").cast("string").alias("entity_key"), clean_text("name_normalised").alias("own_name")
    ).unionByName(new_entities.select("entity_key", F.col("name_normalised").alias("own_name")))
    return touched.join(own, "entity_key", "left").join(first_named, "entity_key", "left").select(
        "entity_key", F.coalesce("own_name", "mention_name").alias("name_normalised"))


def trigram_tokens(name: Column) -> Column:
    """Distinct trigrams of a folded name: alphanumeric words, each padded
    with two spaces before and one after."""
    from tendermart.functions.columns import fold_accents
    words = F.filter(F.split(F.regexp_replace(fold_accents(name), r"[^\p{L}\p{N}]+", " "), " "),
                     lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.flatten(F.transform(padded, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w) - 2), lambda i: F.substring(w, i, 3))))
    return F.array_distinct(grams)


def trigram_similarity_join(queries: DataFrame, entities: DataFrame, threshold: float) -> DataFrame:
    """(query_name, entity_id, score) of every pair whose trigram Jaccard
    score |A ∩ B| / |A ∪ B| is at least `threshold` (> 0), exactly.

    `queries` holds (query_name, g) and `entities` (entity_id, g), `g` the
    distinct trigrams. Joining on every shared trigram would pair all sets
    holding a common trigram (quadratic in its frequency). Instead trigrams
    are put in one global order, rarest first, and each set is indexed only
    by its prefix of |x| - ceil(threshold * |x|) + 1 trigrams: two sets
    scoring at least the threshold always share a prefix trigram, so the
    prefix join finds every such pair while common trigrams, ordered last,
    mostly drop out of it; so do pairs whose sizes alone keep them below the
    threshold. Candidates are then scored on their full sets."""
    if threshold <= 0:
        raise ValueError("the similarity threshold must be above 0")
    q = queries.select("query_name", "g", F.size("g").alias("n"))
    e = entities.select("entity_id", "g", F.size("g").alias("n"))
    freq = (q.select(F.explode("g").alias("t")).unionByName(e.select(F.explode("g").alias("t")))
            .groupBy("t").agg(F.count(F.lit(1)).alias("f")))

    def prefix(df: DataFrame, key: str) -> DataFrame:
        keep = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9)) + 1
        tok = df.select(key, "n", F.explode("g").alias("t")).join(freq, "t")
        w = Window.partitionBy(key).orderBy("f", "t")
        return tok.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep).select(key, F.col("n").alias(f"{key}_n"), "t")

    a, b = F.col("query_name_n"), F.col("entity_id_n")
    cand = prefix(q, "query_name").join(prefix(e, "entity_id"), "t").where(
        F.least(a, b) >= F.greatest(a, b) * threshold - 1e-9).select("query_name", "entity_id").distinct()
    scored = cand.join(q.withColumnRenamed("g", "qg").withColumnRenamed("n", "qn"), "query_name").join(
        e.withColumnRenamed("g", "eg").withColumnRenamed("n", "en"), "entity_id")
    shared = F.size(F.array_intersect("qg", "eg"))
    score = (shared / (F.col("qn") + F.col("en") - shared)).cast("double")
    return scored.select("query_name", "entity_id", score.alias("score")).where(F.col("score") >= threshold)
