"""Raw landing jobs recomputed in plain Python over the landed tables."""

from __future__ import annotations

import duckdb
import pytest
from tendermart.sources.archives import check_dataset_files
from tendermart.sources.tables import read_table


def test_json_files_are_counted_over_all_folders(spark):
    members = [("a", "x", "1.json"), ("a", "y", "2.JSON"), ("b", "", "1.json"), ("c", "", "1.txt")]
    members = spark.createDataFrame([(archive, "gt", "202401", None, False, *file) for archive, *file in members],
                                    "archive string, source_key string, period string, error string, is_dir boolean, directory string, name string")
    catalog = spark.createDataFrame([("gt", ["*.json"])], "source_key string, required_files array<string>")
    assert {r.archive: r.status for r in check_dataset_files(members, catalog).collect()} == {
        "a": "MULTIPLE_FILES", "b": "OK", "c": "MISSING_FILES"}
