"""Offline exports: CSV with a header row and HTML tables."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import html_escape

# RFC 4180 quoting (quotes doubled) and full-precision times, so reading the
# files back with the same options gives the same rows.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV part files with a header; cells with commas, quotes or line breaks are quoted.

    NULL is written as an empty field and the empty string as ``""``.
    """
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back.  An unquoted empty field is NULL, ``""`` the empty string.

    The reader's NULL marker is set to a control character no cell holds, so
    only truly empty unquoted fields (the parser's nulls) become NULL.
    """
    return (spark.read.options(**CSV_OPTIONS).option("nullValue", "\u0000")
            .schema(schema).csv(path))


def _frame_partition(columns: list[str]):
    head = "<table>\n<thead><tr>" + "".join(f"<th>{c}</th>" for c in columns) + "</tr></thead>\n<tbody>"

    def frame(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        started = False
        for b in batches:
            if not started:
                yield pd.DataFrame({"value": [head]})
                started = True
            yield b[["value"]]
        if started:
            yield pd.DataFrame({"value": ["</tbody>\n</table>"]})
    return frame


def write_html(df: DataFrame, path: str) -> None:
    """One complete HTML table per output part; every cell is escaped.

    Cells are escaped and rows rendered by Spark expressions; the Python
    step only adds each part's opening and closing tags.
    """
    cells = [F.concat(F.lit("<td>"), html_escape(F.col(f"`{c}`")), F.lit("</td>")) for c in df.columns]
    rows = df.select(F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("value"))
    framed = rows.mapInPandas(_frame_partition(df.columns), "value string")
    framed.write.mode("errorifexists").text(path)
