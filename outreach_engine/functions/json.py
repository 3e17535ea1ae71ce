"""Reading model responses: fence removal, validity gates and field access.

Parsing uses ``try_parse_json`` (the VARIANT type): it rejects single quotes
and repeated keys, but reads only the first value of its input and ignores
what follows.  ``parse`` therefore parses the text wrapped in ``[`` and
``]`` and accepts it only when that is an array of exactly one element: a
second value or trailing text makes the wrapped form invalid or longer.  The
text must also parse inside an object, as no text can close both wrappers.
The gates also require objects and arrays to start and end with their
brackets.

Arrays are read with ``from_json`` instead, which allows a repeated key inside
an element; its last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

_FENCE = r"(?s)^```[^\n]*\n(.*)\n```$"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def unfence(c: Column) -> Column:
    """Strip white space and remove one enclosing Markdown code fence.

    A fence is a first line starting with three backticks and a last line of
    exactly three backticks.  The inner text is stripped again.
    """
    t = strip_ws(c)
    return strip_ws(F.when(t.rlike(_FENCE), F.regexp_extract(t, _FENCE, 1)).otherwise(t))


def parse(text: Column) -> Column:
    """VARIANT of JSON text holding exactly one value, NULL otherwise."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one = F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(one & as_field.isNotNull(), F.try_variant_get(wrapped, "$[0]", "variant"))


def _variant_as(v: Column, path: str, type_ddl: str) -> Column:
    return F.try_variant_get(v, path, type_ddl)


def object_key_count(v: Column) -> Column:
    return F.size(_variant_as(v, "$", "map<string,variant>"))


def is_nonempty_object(text: Column, v: Column | None = None) -> Column:
    """Text (already unfenced) is a JSON object with at least one key.

    ``v`` is the already parsed text, when the caller has it.
    """
    v = parse(text) if v is None else v
    return (F.coalesce(text.startswith("{") & text.endswith("}"), F.lit(False))
            & v.isNotNull() & F.coalesce(object_key_count(v) > 0, F.lit(False)))


def is_array(text: Column) -> Column:
    """Text (already unfenced) is a JSON array; its objects may repeat keys."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    as_field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v: string>", _STRICT)
    return F.coalesce(text.startswith("[") & text.endswith("]") & (F.size(listed) == 1)
                      & as_field["v"].isNotNull(), F.lit(False))


def is_empty_value(text: Column, v: Column | None = None) -> Column:
    """Text (already unfenced) is exactly an empty object, empty array or null."""
    v = parse(text) if v is None else v
    return F.coalesce(
        (text.startswith("{") & text.endswith("}") & (object_key_count(v) == 0))
        | (text.startswith("[") & text.endswith("]")
           & (F.size(_variant_as(v, "$", "array<variant>")) == 0))
        | (text == "null"),
        F.lit(False))


def raw_fields(text: Column, names: list[str]) -> Column:
    """The named fields of a JSON object as raw text, in one parse.

    Strings come back unescaped, other values as compact JSON with the
    object keys in their original order, missing or null fields as NULL.
    Call it only on text that ``parse`` accepted.
    """
    ddl = ", ".join(f"`{n}`: string" for n in names)
    return F.from_json(text, f"struct<{ddl}>")


def raw_items(text: Column) -> Column:
    """The elements of a JSON array as raw text (see ``raw_fields``)."""
    return F.from_json(text, "array<string>")


def field_text(v: Column, name: str, raw: Column | None = None) -> Column:
    """A field of a JSON object as text.

    Strings come back as they are, other values as compact JSON text, and a
    missing or null field as NULL.  ``raw`` (from ``raw_fields``) keeps the
    original key order of nested objects; without it the text comes from
    the VARIANT, whose objects list their keys sorted.
    """
    if raw is not None:
        return raw[name]
    return _variant_as(v, f"$.{name}", "string")


def field_list_text(v: Column, name: str, sep: str = ", ", raw: Column | None = None) -> Column:
    """A list field flattened to text.

    An array gives its non-null items (strings as they are, other values as
    compact JSON) joined by ``sep``; any other value gives its text; a
    missing or null field gives the empty string.
    """
    if raw is not None:
        is_array_value = _variant_as(v, f"$.{name}", "array<variant>").isNotNull()
        joined = F.array_join(raw_items(raw[name]), sep)
        return F.coalesce(F.when(is_array_value, joined), raw[name], F.lit(""))
    items = _variant_as(v, f"$.{name}", "array<string>")
    return F.coalesce(F.array_join(items, sep), field_text(v, name), F.lit(""))


def typed_items(text: Column) -> Column:
    """The elements of a JSON array as structs of ``item`` (raw text) and ``is_object``.

    As raw text, a string holding ``{}`` looks like an object.  The kind is
    therefore read from a copy of the array whose strings are all emptied.
    """
    emptied = F.regexp_replace(F.regexp_replace(text, r"\\.", ""), r'"[^"]*"', '""')
    return F.zip_with(raw_items(text), raw_items(emptied), lambda item, kind: F.struct(
        item.alias("item"), F.coalesce(kind.startswith("{"), F.lit(False)).alias("is_object")))


def with_parsed(df, response: str = "response"):
    """Add ``_text`` (unfenced response) and ``_v`` (its parse) once per row.

    Later expressions refer to these columns, so each response is stripped,
    unfenced and parsed once.
    """
    return df.withColumn("_text", unfence(F.col(response))).withColumn("_v", parse(F.col("_text")))
