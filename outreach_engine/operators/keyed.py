"""Keyed-table operators: last-row-wins, upsert and delete by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_last_wins(rows: DataFrame, key: str | Sequence[str], order: str = "_row") -> DataFrame:
    """Keep, per key value (NULL is one value), the whole row with the highest ``order``.

    Written as an aggregate rather than a window so that the map side keeps
    one candidate per key before the shuffle: a key holding a large share of
    the rows never lands in one task.  ``order`` must not repeat within a key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in others])
    latest = rows.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in others]).select(*rows.columns)


def upsert(stored: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Insert or replace by key.  ``rows`` must hold one row per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return stored.join(rows.select(*keys), keys, "left_anti").unionByName(rows.select(*stored.columns))


def delete_keys(stored: DataFrame, keys_df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Delete rows whose key appears in ``keys_df``; no cascade."""
    keys = [key] if isinstance(key, str) else list(key)
    return stored.join(keys_df.select(*keys).distinct(), keys, "left_anti")


def apply_defaults(rows: DataFrame, schema, defaults: dict) -> DataFrame:
    """Shape ``rows`` to ``schema``: columns it lacks take their default, or NULL.

    Only absent columns are filled; a NULL the rows carry stays NULL, as in
    an insert that names the column.  ``defaults`` maps column names to
    values or Columns.
    """
    present = set(rows.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            d = defaults.get(f.name)
            value = d if hasattr(d, "alias") and not isinstance(d, str) else F.lit(d)
            cols.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*cols)
