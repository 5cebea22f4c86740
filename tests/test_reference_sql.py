"""Every job that has reference SQL matches it on the small and the odd table sets."""

import pytest

from leadloom.plans import ingest
from tests.oracle import assert_same_rows


def test_stream_reference_sql_agrees_with_sequential_loads(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from leadloom.sources.tables import read_table

    reactions = read_table(spark, sf_small, "reactions")
    links = read_table(spark, sf_small, "post_links")
    wh = ingest.warehouse_from_stored(spark, sf_small, str(tmp_path / "wh"))
    rows = []
    for e in sorted(r[0] for r in reactions.select("export_no").distinct().collect()):
        for t, n in ingest.run_ingest(reactions.where(F.col("export_no") == e), links, wh, load_id=e).collect():
            rows.append((e, t, n))
    got = spark.createDataFrame(rows, "export_no bigint, table_name string, rows_loaded bigint")
    assert_same_rows(got, sf_small, ingest.INGEST_REACTIONS_STREAM_SQL)
