"""Properties of the sheet sync on generated sheets (made-up companies and cells)."""

import datetime as dt
from hypothesis import strategies as st
from outreach_engine.schemas import COMPANY_SPEC, ENRICHMENT_FIELDS

AS_OF = dt.datetime(2024, 6, 20, 12, 0)
KEYS = st.sampled_from(["Acme", "acme", " Acme", "Beta", "123", "", "  ", None, "Ünï"])
CELLS = st.sampled_from([None, "", "a, b", "a;b\nc", " x "])
FLAGS = st.sampled_from([None, "", "TRUE", "no", " Yes ", "1", "maybe", "n/a"])


def sheet_rows(draw_rows):
    out = []
    for i, (key, cell, flag, flag2) in enumerate(draw_rows):
        vals = [cell] * len(ENRICHMENT_FIELDS)
        out.append((i + 1, key, *vals, flag, flag2))
    return out


ROWS = st.lists(st.tuples(KEYS, CELLS, FLAGS, FLAGS), max_size=12)
STORED = st.lists(st.tuples(st.sampled_from(["Acme", "Beta", "Gone", "123"]), CELLS,
                            st.sampled_from([None, True, False])), max_size=4,
                  unique_by=lambda r: r[0])


def test_named_sheet_scans(spark, sf_dir, tmp_path):
    import os

    import pytest

    from outreach_engine.sources.sheets import scan_company_sheet, scan_research_sheet
    company = scan_company_sheet(spark, os.path.join(sf_dir, "company_sheet.parquet"))
    assert company.columns == list(COMPANY_SPEC.sheet_columns)
    research = scan_research_sheet(spark, os.path.join(sf_dir, "research_sheet.parquet"))
    assert research.columns == ["_row", "company", "company_info", "contact_info"]
    with pytest.raises(ValueError):
        scan_company_sheet(spark, None)
