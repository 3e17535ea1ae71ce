"""Text helpers: white-space stripping, list splitting, URL and HTML encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: the Unicode
# White_Space property plus the four ASCII information separators.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"

# List cells are separated by commas, semicolons or line breaks.
LIST_SEPARATORS = r"[,;\r\n]"


def strip_ws(c: Column) -> Column:
    """Remove white space (Unicode included) at both ends; NULL stays NULL."""
    return F.regexp_replace(c, _STRIP, "")


def is_blank(c: Column) -> Column:
    """True for NULL or for text that is empty after stripping white space."""
    return c.isNull() | (strip_ws(c) == "")


def split_items(c: Column) -> Column:
    """Split a list cell on commas, semicolons and line breaks.

    Items are stripped of white space and empty items dropped.  NULL gives an
    empty array.  Order and repeats are kept.
    """
    parts = F.split(F.coalesce(c, F.lit("")), LIST_SEPARATORS, -1)
    stripped = F.transform(parts, strip_ws)
    return F.filter(stripped, lambda x: x != "")


def split_distinct(c: Column) -> Column:
    """``split_items`` without repeats, keeping first-occurrence order."""
    return F.array_distinct(split_items(c))


def form_encode(c: Column) -> Column:
    """Encode text as in HTML forms (UTF-8 bytes).

    ASCII letters, digits and ``-._~`` are kept, a space becomes ``+`` and
    every other byte ``%XX`` with upper-case hex.  ``url_encode`` keeps ``*``
    and escapes ``~``, so those two are corrected.
    """
    enc = F.url_encode(c)
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def slug(c: Column) -> Column:
    """Lower-case text with each run of non letters/digits turned into one '-'."""
    dashed = F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


def html_escape(c: Column) -> Column:
    """Escape the five HTML-special characters; NULL becomes the empty string."""
    out = F.coalesce(c.cast("string"), F.lit(""))
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                     ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out
