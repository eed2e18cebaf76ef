"""Tables with long texts: Python gets few rows at a time."""

from pyspark.sql import functions as F

from tendermart.sources.tables import read_table


def test_python_gets_long_pages_by_size(spark, tmp_path):
    # Made-up pages of 400 kB.
    spark.range(160).select(F.col("id").alias("page_id"), F.repeat(F.lit("abcd"), 100_000).alias("html")).write.parquet(
        str(tmp_path / "listing_pages.parquet"))

    def sizes(batches):
        for batch in batches:
            yield batch.groupby(lambda _: 0).agg(rows=("page_id", "size"))

    pages = read_table(spark, str(tmp_path), "listing_pages").coalesce(1)
    found = [row["rows"] for row in pages.mapInPandas(sizes, "rows long").collect()]
    assert sum(found) == 160 and max(found) <= 25
