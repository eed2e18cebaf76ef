"""What the landed source data holds, field by field, to map new sources and notice changed ones."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.functions.columns import clean_text
from tendermart.model import RELATIONAL_DATASETS
from tendermart.sources.tables import read_table

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A value of a field and how often it occurs; `kind` is null for one that is not filled.
VALUES = "dataset string, field string, kind string, value binary, length int, times long"
BOOKKEEPING = ("period", "row_pos")


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _number(value: Decimal) -> str:
    """One text for equal numbers, however long: 1, 1.0 and 10e-1 are the same."""
    sign, digits, exponent = value.as_tuple()
    text = "".join(map(str, digits)).lstrip("0")
    bare = text.rstrip("0")
    return f"{'-' * sign}{bare}e{exponent + len(text) - len(bare)}" if bare else "0"


def json_fields(record: str | None) -> Iterator[tuple[str, str | None, str | None, int | None]]:
    """(path, kind, value, length) of everything inside a JSON object; nothing for other texts. Only texts,
    numbers and booleans have a value, only texts a length."""
    try:
        root = json.loads(record or "", parse_int=Decimal, parse_float=Decimal, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return
    waiting = [("", root)] if isinstance(root, dict) else []
    while waiting:
        path, inside = waiting.pop()
        members = inside.items() if isinstance(inside, dict) else (("[]", value) for value in inside)
        for name, value in members:
            field = path + name if isinstance(inside, list) or not path else f"{path}.{name}"
            if isinstance(value, dict | list):
                waiting.append((field, value))
                yield field, "object" if isinstance(value, dict) else "list", None, None
            elif isinstance(value, bool):
                yield field, "boolean", str(value), None
            elif isinstance(value, Decimal):
                yield field, "number", _number(value), None
            elif value and value.strip():
                yield field, "text", value, len(value)
            else:
                yield field, None, None, None


def _record_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        times = Counter(found for record in batch["record"] for found in json_fields(record))
        # JSON may escape half of a surrogate pair, which plain UTF-8 cannot hold.
        yield pd.DataFrame([("release_records", field.encode("utf-8", "backslashreplace").decode(), kind,
                             None if value is None else value.encode("utf-8", "surrogatepass"), length, count)
                            for (field, kind, value, length), count in times.items()],
                           columns=["dataset", "field", "kind", "value", "length", "times"]).astype({"length": "Int32"})


def _column_values(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    rows = read_table(spark, base_dir, dataset)
    cells = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("text"))
                      for name in rows.columns if name not in BOOKKEEPING])
    text = F.when(clean_text("cell.text").isNotNull(), F.col("cell.text"))
    return rows.select(F.explode(cells).alias("cell")).select(
        F.lit(dataset).alias("dataset"), "cell.field", F.when(text.isNotNull(), F.lit("text")).alias("kind"),
        text.cast("binary").alias("value"), F.length(text).alias("length"), F.lit(1).cast("long").alias("times"))


def profile_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the relational tables and per path inside the release records: how often it occurs and is
    filled, with which kinds of values, how many distinct ones, and how long its texts get.

    Equal values are added up before they are shuffled, and again before they are counted, so a value that most
    rows share costs little."""
    values = read_table(spark, base_dir, "release_records").select("record").mapInPandas(_record_values, VALUES)
    for dataset in RELATIONAL_DATASETS:
        values = values.union(_column_values(spark, base_dir, dataset))
    values = values.groupBy("dataset", "field", "kind", "value").agg(F.sum("times").alias("times"), F.max("length").alias("length"))
    return values.groupBy("dataset", "field").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"), F.sum("times").alias("value_count"),
        F.coalesce(F.sum(F.when(F.col("kind").isNotNull(), F.col("times"))), F.lit(0)).cast("long").alias("filled_count"),
        F.count("value").alias("distinct_count"), F.max("length").cast("int").alias("max_length"))
