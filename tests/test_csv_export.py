"""CSV exports that replace each other. Names are made up for the tests."""

import pytest
from leadloom.sources import export


def test_a_broken_export_leaves_the_old_one(spark, tmp_path):
    path = str(tmp_path / "names")
    export.write_csv(spark.createDataFrame([("Ada",)], "name string"), path)

    def stop(_):
        raise RuntimeError("stopped during the write")

    with pytest.raises(Exception, match="stopped during the write"):
        export.write_csv(spark.createDataFrame([("Bo",)], "name string").mapInPandas(stop, "name string"), path)
    assert [r["name"] for r in export.read_csv_text(spark, path, ["name"]).collect()] == ["Ada"]


def test_large_exports_have_files_that_a_spreadsheet_can_open(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "SPREADSHEET_ROWS", 11)
    export.write_csv(spark.range(95).selectExpr("id"), str(tmp_path / "ids"))
    files = [f.read_text().splitlines() for f in (tmp_path / "ids").glob("*.csv")]
    assert all(lines[0] == "id" and len(lines) <= 11 for lines in files)
    assert sorted(int(x) for lines in files for x in lines[1:]) == list(range(95))
