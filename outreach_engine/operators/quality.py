"""Key and reference checks; Parquet enforces neither, so jobs check before writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table, key values that are NULL or occur more than once.

    ``tables`` maps a table name to ``(frame, key column)``.
    """
    parts = []
    for name, (df, key) in tables.items():
        # Group on the key's own type; only the few violations are cast to text.
        counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.filter(F.col("_k").isNull() | (F.col("n") > 1))
                     .select(F.lit(name).alias("table_name"), F.col("_k").cast("string").alias("key_value"),
                             F.col("n").cast("bigint")))
    return _union(parts)


def version_violations(drafts: DataFrame) -> DataFrame:
    """(contact, version) pairs used by more than one draft; NULL parts are exempt."""
    return (drafts.filter(F.col("contact_email").isNotNull() & F.col("draft_version").isNotNull())
            .groupBy("contact_email", "draft_version").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .filter(F.col("n") > 1))


def orphan_rows(relations: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Child values with no equal parent value, per relationship.

    ``relations`` holds ``(name, child, child column, parent, parent column)``.
    Children are counted per value first, so the anti-join sees one row per
    value however many rows share it.
    """
    parts = []
    for name, child, ccol, parent, pcol in relations:
        vals = (child.filter(F.col(ccol).isNotNull())
                .groupBy(F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("n")))
        parents = parent.select(F.col(pcol).alias("_v")).distinct()
        parts.append(vals.join(parents, "_v", "left_anti")
                     .select(F.lit(name).alias("relationship"),
                             F.col("_v").cast("string").alias("child_key"),
                             F.col("n").cast("bigint")))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
