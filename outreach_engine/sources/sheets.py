"""Spreadsheet exports.

A tab is exported as CSV files (header row), JSON lines or Parquet, every cell
a string, plus a ``_row`` ordinal (the sheet row number) so that "the row
further down wins" survives distributed reading.  Headers may be the table's
column names (``website_url``) or their spelling in the sheet (``Website Url``,
in any case); the title-cased header wins when both are present.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TableSpec


def title_header(column: str) -> str:
    """Header a column carries in the sheet: ``website_url`` -> ``Website Url``."""
    return column.replace("_", " ").title()


def column_name(header: str) -> str:
    """The column a header stands for: ``Website Url`` and ``website url`` are ``website_url``."""
    return header.strip("\ufeff \t\r\n").lower().replace(" ", "_")


def header_places(headers: Iterable[str]) -> dict[str, int]:
    """Where each column stands in a header row; of several headers for one column the title-cased one counts."""
    places: dict[str, int] = {}
    for i, header in enumerate(headers):
        name = column_name(header)
        if name and (name not in places or header == title_header(name)):
            places[name] = i
    return places


def _scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files whose headers may differ in order and in columns, in one pass.

    The first line of each file is read on its own; files with the same
    header form a group, and each group's rows are read by its own places.
    The driver sees one line per different header.
    """
    lines = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_at"),
                                          F.monotonically_increasing_id().alias("_line")).filter("_at = 0"))
    files = lines.groupBy("_file").agg(F.min_by("value", "_line").alias("_header")).checkpoint()
    places = {r["_header"]: header_places(next(csv.reader([r["_header"]]), [])) for r in files.select("_header").distinct().collect()}
    names = list(dict.fromkeys(name for found in places.values() for name in found))
    width = max((max(found.values(), default=0) + 1 for found in places.values()), default=1)
    groups = spark.createDataFrame([(h, [found.get(n, -1) for n in names]) for h, found in places.items()], "_header string, _places array<int>")
    # Multi-line cells force whole-file reads; scale by file count.
    rows = (spark.read.options(header=True, multiLine=True, escape='"').schema(", ".join(f"c{i} string" for i in range(width)))
            .csv(path).select(F.array(*[f"c{i}" for i in range(width)]).alias("_cells"), F.col("_metadata.file_path").alias("_file")))
    # CSV cannot tell a blank cell from a missing one; a sheet's blank cell is the empty string.
    placed = rows.join(files.join(groups, "_header").select("_file", "_places"), "_file")
    at = lambda i: F.get("_places", F.lit(i))
    return placed.select(*[F.when(at(i) >= 0, F.coalesce(F.get("_cells", at(i)), F.lit(""))).alias(n) for i, n in enumerate(names)])


def sheet_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read every record of an exported tab, all cells as strings.

    From CSV files the columns come under their column names, in whatever
    order each file has them; a column that a file lacks is NULL there.
    """
    if fmt == "csv":
        return _scan_csv(spark, path)
    if fmt == "json":
        return spark.read.option("primitivesAsString", True).json(path)
    return spark.read.parquet(path)


def header_projection(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Pick the synced columns by header; absent headers give NULL.

    Extra columns are dropped.  ``_row`` is cast to BIGINT for ordering; an
    export without it is refused, as nothing else says which of a company's
    rows stands further down.
    """
    places = header_places(raw.columns)
    if spec.key not in places:
        raise ValueError(f"sheet for {spec.table} has no '{title_header(spec.key)}' header")
    if spec.order not in places:
        raise ValueError(f"sheet for {spec.table} has no '{spec.order}' column with the row numbers")
    cols = []
    for name in spec.sheet_columns:
        c = F.col("`" + raw.columns[places[name]].replace("`", "``") + "`") if name in places else F.lit(None)
        cols.append(c.cast("bigint" if name == spec.order else "string").alias(name))
    return raw.select(*cols)


def scan_sheet(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """``sheet_scan`` bound to a table's synced columns."""
    return header_projection(sheet_scan(spark, path, fmt), spec)


def scan_company_sheet(spark: SparkSession, path: str | None, fmt: str = "parquet") -> DataFrame:
    """The exported "Processed Companies" tab, bound to the company sync's columns."""
    from ..schemas import COMPANY_SPEC
    if not path:
        raise ValueError("no location given for the company sheet export")
    return scan_sheet(spark, path, COMPANY_SPEC, fmt)


def scan_research_sheet(spark: SparkSession, path: str | None, fmt: str = "parquet") -> DataFrame:
    """The exported "Company Research" tab, bound to the research sync's columns."""
    from ..schemas import RESEARCH_SPEC
    if not path:
        raise ValueError("no location given for the research sheet export")
    return scan_sheet(spark, path, RESEARCH_SPEC, fmt)
