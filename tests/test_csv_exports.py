"""Loading CSV exports written by another program."""

import csv

import pytest

from tillroll.plans.tables import load_csv_exports
from tillroll.sources import csv_io
from tillroll.sources.tables import SCHEMAS, read_all

# Made-up rows with text that CSV readers often change.
ODD_TEXT = ['a, "b"', "line\nbreak\r\nand more", "NA", "None", "null", "  blanks  ", "é漢🙂;\t", "\\", '\\"', "'", "x" * 12_000]


def write(path, name, rows):
    with open(path / f"{name}.csv", "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(SCHEMAS[name].fieldNames())
        out.writerows(rows)


def test_exports_load_as_they_were(spark, tmp_path):
    articles = [[t if f.dataType.simpleString() == "string" else i for f in SCHEMAS["articles"]] for i, t in enumerate(ODD_TEXT)]
    customers = [["c1", 1.0, None, "NA", "", 33.0, "p"], ["c2", None, None, None, "None", None, "p"]]
    purchases = [["2020-01-01", "c1", 5, 0.1 + 0.2, 1]] * 2 + [[" 2020-1-1", "c2", 7, None, 2]]
    for name, rows in (("articles", articles), ("customers", customers), ("purchases", purchases)):
        write(tmp_path, name, rows)
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_csv_exports(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    loaded = read_all(spark, f"{tmp_path}/out")
    assert sorted(map(list, loaded["articles"].collect())) == sorted(articles)
    assert sorted(map(list, loaded["customers"].collect())) == [["c1", 1.0, None, "NA", None, 33.0, "p"], customers[1]]
    assert sorted(map(repr, map(list, loaded["purchases"].collect()))) == sorted(map(repr, purchases))
    assert len(report) == 37
    assert report["articles", "detail_desc"] == (25, 11, 11, 11, sum(map(len, ODD_TEXT)))
    assert report["customers", "FN"] == (2, 2, 1, 1, 1.0) and report["customers", "Active"] == (3, 2, 0, 0, 0.0)
    assert report["purchases", "t_dat"] == (1, 3, 3, 2, 29.0) and report["purchases", "price"] == (4, 3, 2, 1, 2 * (0.1 + 0.2))


def test_a_value_of_the_wrong_type_ends_the_load(spark, tmp_path):
    write(tmp_path, "articles", [["many"] * 25])
    with pytest.raises(Exception, match="(?i)malformed|cast|parse"):
        load_csv_exports(spark, str(tmp_path), f"{tmp_path}/out")


def test_large_tables_are_written_as_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    rows = [("2020-01-01", f"c{i}", i, 0.5, 1) for i in range(25)]
    csv_io.write_csv(spark.createDataFrame(rows, SCHEMAS["purchases"]).coalesce(1), f"{tmp_path}/purchases.csv")
    assert len(list((tmp_path / "purchases.csv").glob("part-*"))) == 3
    assert sorted(map(tuple, csv_io.read_csv(spark, f"{tmp_path}/purchases.csv", SCHEMAS["purchases"]).collect())) == sorted(rows)
