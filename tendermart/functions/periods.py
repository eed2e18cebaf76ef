"""Package months: validating period expressions and rendering source URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PERIOD_RE = re.compile(r"^\s*(\d{6})\s*(?:-\s*(\d{6})\s*)?$")


class PeriodError(ValueError):
    """A period expression that is not a valid month or month range."""


def parse_period_expression(text: str, allow_range: bool = True) -> tuple[str, str]:
    """Validate 'YYYYMM' or 'YYYYMM-YYYYMM' (spaces allowed) and return the
    inclusive (first, last) months. Year at least 1, month 1..12, start not
    after end; a current-state source (`allow_range=False`) takes one month."""
    m = _PERIOD_RE.match(text or "")
    if not m:
        raise PeriodError(f"invalid period expression {text!r}")
    first, last = m.group(1), m.group(2) or m.group(1)
    if m.group(2) and not allow_range:
        raise PeriodError("a current-state source takes a single month")
    for p in (first, last):
        if int(p[:4]) < 1 or not 1 <= int(p[4:]) <= 12:
            raise PeriodError(f"invalid month {p!r}")
    if first > last:
        raise PeriodError(f"range start {first} is after its end {last}")
    return first, last


def month_list(first: str, last: str) -> Column:
    """Array of the months (YYYYMM) from `first` to `last` inclusive."""
    a = F.to_date(F.lit(first + "01"), "yyyyMMdd")
    b = F.to_date(F.lit(last + "01"), "yyyyMMdd")
    return F.transform(F.sequence(a, b, F.expr("interval 1 month")), lambda d: F.date_format(d, "yyyyMM"))


def render_url(template: Column, period: Column) -> Column:
    """Fill {period} (YYYYMM), {year} and an unpadded {month} into a URL
    template."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(
        template, r"\{period\}", period),
        r"\{year\}", F.substring(period, 1, 4)),
        r"\{month\}", F.substring(period, 5, 2).cast("int").cast("string"))


def expand_periods(spark: SparkSession, catalog: DataFrame, source_key: str, text: str) -> DataFrame:
    """Months of a period expression for one catalogue source, with each
    month's source URL. Historical sources need a period; current-state
    sources reject ranges."""
    row = catalog.where(F.col("source_key") == source_key).select("mode").first()
    if row is None:
        raise PeriodError(f"unknown source {source_key!r}")
    first, last = parse_period_expression(text, allow_range=row["mode"] != "current")
    src = catalog.where(F.col("source_key") == source_key).select("url_template")
    return src.select(F.explode(month_list(first, last)).alias("period"), "url_template").select(
        "period", render_url(F.col("url_template"), F.col("period")).alias("source_url"))
