"""Plain-Python statements of the model-log rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import os

import pandas as pd


def load(tables_dir: str, name: str) -> list[dict]:
    df = pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))
    df = df.astype(object).where(df.notna(), None)
    return df.to_dict("records")


class Invalid(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise Invalid(name)


def strict(text, repeats=False):
    """The only value in ``text``, or Invalid; ``repeats`` allows repeated keys, the last one counting."""
    try:
        return json.loads(text, object_pairs_hook=dict if repeats else _no_repeats, parse_constant=_no_constants)
    except (ValueError, Invalid):
        return Invalid


def unfence(s: str) -> str:
    t = s.strip()
    lines = t.split("\n")
    if len(lines) >= 3 and lines[0].startswith("```") and lines[-1] == "```":
        t = "\n".join(lines[1:-1]).strip()
    return t


def answered(r) -> bool:
    return r["error"] is None and r["response"] is not None


def usable(r) -> bool:
    if not answered(r):
        return False
    if r["stage"] == "synthesis":
        v = strict(unfence(r["response"]))
        return isinstance(v, dict) and len(v) > 0
    if r["stage"] == "contacts":
        return isinstance(strict(unfence(r["response"]), repeats=True), list)
    return True


def latest(rows, tie="response"):
    """Latest attempt; ties by the smallest ``tie`` value (NULL first)."""
    return min(rows, key=lambda r: (-r["called_at"].timestamp(), r[tie] is not None, r[tie] or ""))


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def list_text(v):
    if v is None:
        return ""
    if isinstance(v, list):
        return ", ".join(as_text(x) for x in v if x is not None)
    return as_text(v)


def group(rows, key):
    out = {}
    for r in rows:
        out.setdefault(key(r), []).append(r)
    return out
