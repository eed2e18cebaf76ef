"""The stages of a load that its later stages share."""

from __future__ import annotations

import os
from threading import Barrier

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from tendermart.model import RELATIONAL_DATASETS
from tendermart.operators import mart
from tendermart.operators.common import Canonical
from tendermart.operators.entities import supplier_mentions
from tendermart.operators.mart import latest_of_sources
from tendermart.operators.ocds import buyers_array
from tendermart.operators.relational import normalise_relational, prepare_lines
from tendermart.plans.warehouse import materialise_canonical
from tendermart.sources.releases import parse_records, usable_releases
from tendermart.storage import PLAIN_VALUES, Workspace


def _source(spark, key: str, rows: list[tuple[str, str, str]]) -> Canonical:
    """Candidates (cand_id, process_id, period), each with one child of every kind."""
    df = spark.createDataFrame([(key, *row, 0) for row in rows],
                               "source_key string, cand_id string, process_id string, period string, _ord int")
    return Canonical(df, df, df, df)


def test_only_sources_with_replaced_candidates_are_looked_up(spark):
    once = _source(spark, "once", [("a1", "a", "202401"), ("b1", "b", "202402")])
    again = _source(spark, "again", [("c1", "c", "202401"), ("c2", "c", "202402"), ("d1", "d", "202401")])
    found = latest_of_sources({"once": once, "again": again}, Workspace(spark, "test"))
    for part in (found.processes, found.items, found.awards, found.buyers):
        assert sorted(r.cand_id for r in part.collect()) == ["a1", "b1", "c2", "d1"]
    assert found.items._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_lines_leave_the_texts_of_a_notice_to_the_header(spark):
    def table(name, **values):
        columns = [*RELATIONAL_DATASETS[name], "period", "row_pos"]
        return spark.createDataFrame([tuple({"row_pos": 1, "period": "202401", **values}.get(c) for c in columns)],
                                     ", ".join(f"{c} {'long' if c == 'row_pos' else 'string'}" for c in columns))

    tables = {"award_lines": table("award_lines", nro_sicop="1", linea="1", monto_adju_linea="5"),
              "notices": table("notices", nro_sicop="1", cartel_nm="Road", tipo_moneda="USD", cedula_institucion="9"),
              "institutions": table("institutions", cedula="9", nombre_institucion="Town"),
              "supplier_registry": table("supplier_registry", cedula_proveedor="7")}
    lines = prepare_lines(tables, per_period=False)
    assert "n_cartel_nm" not in lines.columns
    canon = normalise_relational(tables, per_period=False, lines=lines)
    header = canon.processes.first()
    assert (header.title, header.buyer_name, header.buyer_tax_id) == ("Road", "Town", "9")
    assert (header.stats.has_notice, header.stats.has_institution) == (True, True)
    assert canon.awards.first().currency_code == "USD"


def test_parsed_records_are_kept_without_their_text(spark):
    rows = spark.createDataFrame([(1, "202401", '{"ocid": "x"}'), (2, "202401", "no record")],
                                 "row_pos long, period string, record string")
    kept = usable_releases(parse_records(rows))
    assert "record" not in kept.columns
    assert [(r.row_pos, r.record_id) for r in kept.collect()] == [(1, "x")]


def test_stages_that_do_not_need_each_other_are_written_side_by_side(spark):
    together = Barrier(3)

    class Meeting:
        def write(self, name, df):
            together.wait(timeout=20)  # an error unless all three are being written
            return df

    canon = materialise_canonical(Meeting(), _source(spark, "once", [("a1", "a", "202401")]))
    assert canon.processes.first().cand_id == "a1"


def test_tables_of_plain_values_are_written_without_extremes(spark):
    folder = Workspace(spark, "test", PLAIN_VALUES)
    assert folder.write("names", spark.range(3).select(F.col("id").cast("string").alias("name"))).count() == 3
    files = ds.dataset(os.path.join(folder.path.removeprefix("file:"), "names")).get_fragments()
    assert not any(file.metadata.row_group(i).column(0).is_stats_set for file in files for i in range(file.metadata.num_row_groups))


@pytest.mark.parametrize("few", [0, 100])
def test_only_rows_whose_id_repeats_are_moved(spark, monkeypatch, few):
    monkeypatch.setattr(mart, "FEW_IDS", few)
    rows = Workspace(spark, "test").write("awards", spark.createDataFrame(
        [(1, 1, "a", "old"), (1, 2, "a", "last"), (0, 9, "a", "older"), (1, 1, "b", "only")],
        "_cord long, award_pos long, award_id string, title string"))
    found = mart.last_of_written(rows, "award_id", "award_pos")
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1, 2, "last"), ("b", 1, 1, "only")]
    single = mart.last_of_written(rows.where("title LIKE 'o%y'"), "award_id", "award_pos")
    assert [r.title for r in single.collect()] == ["only"]
    assert "Exchange" not in single._jdf.queryExecution().executedPlan().toString()


def test_only_names_that_need_composing_pass_through_python(spark):
    names = {1: "  Jose\u0301  Mora ", 2: "Ana \u00d1 ", 3: None}  # made up for the test
    rows = spark.createDataFrame([("CR", "x", "202401", 1, at, 0, "7", None, name) for at, name in names.items()], (
        "country_code string, source_system string, period string, _cord long, award_pos long, supplier_pos int, "
        "supplier_tax_id string, supplier_id_source string, supplier_name string"))
    found = supplier_mentions(rows)
    assert {r.award_pos: r.name_normalised for r in found.collect()} == {1: "Jos\u00e9 Mora", 2: "Ana \u00d1", 3: None}
    plain, composed = found._jdf.queryExecution().optimizedPlan().toString().split("\n+- ")
    assert "ArrowEvalPython" not in plain and "ArrowEvalPython" in composed


def test_buyers_of_a_release_are_gathered_once(spark):
    record = ('{"ocid": "x", "buyer": {"id": "1", "name": "Town"}, "parties": [{"id": "1", "name": "Town", "roles": ["buyer"]}, '
              '{"id": "2", "name": "Port", "roles": ["procuringEntity"]}, {"id": "3", "name": "Shop", "roles": ["supplier"]}]}')
    rows = spark.createDataFrame([(1, "202401", record)], "row_pos long, period string, record string")
    found = usable_releases(parse_records(rows)).select(buyers_array(F.col("release")).alias("buyers"))
    assert [b.name for b in found.first().buyers] == ["Town", "Port"]
    assert found._jdf.queryExecution().analyzed().toString().count("procuringentity") == 1
