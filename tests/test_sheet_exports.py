"""CSV exports as users save them: headers in any order and case, cells of any text."""

import csv

import pytest

from outreach_engine.sources.sheets import scan_company_sheet, scan_research_sheet

CELLS = ["", " padded ", 'say "hi", then', "back\\slash \\", "two\nlines", "tab\tand é漢　", "007", "TRUE", "a;b,c,", '"', "\\\"", "x\r\ny"]


def write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "company tab (1)"
    folder.mkdir()
    write(folder / "a.csv", ["_row", "Company", "Summary", "Notes"], [[i, f"a{i}", c, "n"] for i, c in enumerate(CELLS)])
    write(folder / "b.csv", ["Notes", "Summary", "Website Url", "_row", "Company"], [[c, c, "url", 100 + i, f"b{i}"] for i, c in enumerate(CELLS)])
    write(folder / "c.csv", ["website url", "company", "_row"], [["lower", "c", 200]])
    write(folder / "d.csv", ["\ufeffcompany", "Company", "_row"], [["lower", "title", 300]])
    got = {r["_row"]: (r["company"], r["summary"], r["website_url"]) for r in scan_company_sheet(spark, str(folder), "csv").collect()}
    assert got == ({i: (f"a{i}", c, None) for i, c in enumerate(CELLS)} | {100 + i: (f"b{i}", c, "url") for i, c in enumerate(CELLS)}
                   | {200: ("c", None, "lower"), 300: ("title", None, None)})


@pytest.mark.parametrize(("header", "missing"), [(["_row", "Summary"], "Company"), (["Company", "Summary"], "_row")])
def test_missing_headers_are_named(spark, tmp_path, header, missing):
    write(tmp_path / "a.csv", header, [["1", "x"]])
    with pytest.raises(ValueError, match=missing):
        scan_company_sheet(spark, str(tmp_path), "csv")


def test_research_tab(spark, tmp_path):
    write(tmp_path / "a.csv", ["Company Info", "Company", "_row"], [["", "", 4]])
    assert [tuple(r) for r in scan_research_sheet(spark, str(tmp_path), "csv").collect()] == [(4, "", "", None)]
