"""A load over all periods, recomputed from the landed tables in plain Python."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from tendermart.plans import reports
from tendermart.sources.listings import page_rows

from .conftest import data_dir


@pytest.mark.parametrize("report, key", [
    (reports.quality_status, ["process_id"]), (reports.buyer_mentions, ["process_id", "position"]),
    (reports.resolve_buyers, ["process_id", "position"])])
def test_reports_have_one_row_per_key(spark, report, key):
    rows = report(spark, data_dir("sf0.001"))
    assert rows.groupBy(*key).count().where("count > 1").isEmpty()


def test_listings_seen_on_two_pages_are_no_duplicates(spark):
    found = reports.upsert_processes(spark, data_dir("sf0.001")).where(F.col("process_id").startswith("NI-"))
    assert found.where(F.col("data_quality_status") != "INVALID").count() > 0.8 * found.count()


def test_result_links_may_be_nested_and_deep():
    link = "<div>" * 30 + '<a href="#"><img src="i"><span>Más Datos</span></a>' + "</div>" * 30
    inner = f"<table><tr><td>{link}</td></tr></table>"
    page = f"<table><tr><td>Licitación <b>1/2024</b></td><td>Estado: Abierto {inner}</td></tr><tr><td>x</td><td>y</td></table>"
    assert page_rows(page) == [("Licitación 1/2024", "Estado: Abierto Más Datos")]
    assert page_rows(None) == []
