"""Reading the scraper's CSV export and the sheet's CSV grid; SQL over landed tables.

Names, links and headlines are made up for the tests.
"""

import os

from leadloom.plans import ingest
from leadloom.sources.files import read_export_csv, read_link_sheet_csv, run_sql

EXPORT = (
    'postUrl,name,profileLink,occupation,extra,companyName\n'
    'p/1,Ada Quill,u/ada,"Builds ""things"", mostly",x,\n'
    'p/2,NA,u/na,"line one\nline two",y,"Acme, Inc."\n'
    'p/1,Bo,u/bo,,z,NULL\n'
)
SHEET = 'link,post,id\np/1,Launch,1\np/3,,3\np/3,Repost again,4\n'


def _write(tmp_path, name, text):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "part-0001.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_export_csv_by_name_in_file_order(spark, tmp_path):
    path = _write(tmp_path, "export", EXPORT)
    rows = read_export_csv(spark, path).orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == [0, 1, 2]
    assert [r["export_no"] for r in rows] == [1, 1, 1]
    assert rows[0]["occupation"] == 'Builds "things", mostly'
    assert rows[1]["occupation"] == "line one\nline two"
    assert rows[1]["companyName"] == "Acme, Inc."
    assert rows[0]["degree"] is None and rows[0]["exported_at"] is not None
    clean = ingest.clean_export(read_export_csv(spark, path)).orderBy("row_no").collect()
    assert clean[1]["name"] is None and clean[2]["companyName"] is None


def test_export_files_are_numbered_by_name(spark, tmp_path):
    folder = tmp_path / "many"
    folder.mkdir()
    for i in (2, 1, 3):
        (folder / f"export-{i}.csv").write_text(f"postUrl,name\np/{i},n{i}\np/{i},m{i}\n", encoding="utf-8")
    rows = read_export_csv(spark, str(folder)).collect()
    got = sorted((r["export_no"], r["row_no"], r["name"]) for r in rows)
    assert got == [(1, 0, "n1"), (1, 1, "m1"), (2, 0, "n2"), (2, 1, "m2"), (3, 0, "n3"), (3, 1, "m3")]


def test_each_file_keeps_its_own_column_order(spark, tmp_path):
    folder = tmp_path / "orders of columns"
    folder.mkdir()
    (folder / "export-1.csv").write_text("postUrl,name,profileLink\np/1,Ada,u/ada\n", encoding="utf-8")
    (folder / "export-2.csv").write_text("profileLink,degree,postUrl,name\nu/bo,2nd,p/2,Bo\nu/cy,,p/2,Cy\n", encoding="utf-8")
    rows = read_export_csv(spark, str(folder)).orderBy("export_no", "row_no").collect()
    assert [(r["export_no"], r["row_no"], r["postUrl"], r["name"], r["profileLink"], r["degree"]) for r in rows] == [
        (1, 0, "p/1", "Ada", "u/ada", None), (2, 0, "p/2", "Bo", "u/bo", "2nd"), (2, 1, "p/2", "Cy", "u/cy", None),
    ]


def test_link_sheet_grid(spark, tmp_path):
    rows = read_link_sheet_csv(spark, _write(tmp_path, "sheet", SHEET)).orderBy("link_ord").collect()
    assert [tuple(r) for r in rows] == [
        (0, "link", "post", "id"), (1, "p/1", "Launch", "1"), (2, "p/3", "", "3"), (3, "p/3", "Repost again", "4"),
    ]


def test_sql_over_landed_tables(spark, sf_small):
    df = run_sql(spark, sf_small, "SELECT count(*) AS n FROM stored_contacts c LEFT JOIN stored_posts p ON c.postId = p.postId")
    assert df.first()["n"] >= 171
    assert os.path.isdir(sf_small)
