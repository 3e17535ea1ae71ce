"""Column helpers against Python's own definitions."""

import sys

from pyspark.sql import functions as F
from outreach_engine.functions.json import unfence
from outreach_engine.functions.text import form_encode, slug, split_items, strip_ws


def test_strip_matches_python_isspace(spark):
    spaces = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    near = ["​", "⁠", "﻿", "\x00", "a", "᠎"]
    rows = [(f"{c}x{c}",) for c in spaces + near]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(strip_ws(F.col("s"))).collect()]
    assert got == [s.strip() for (s,) in rows]


def test_split_and_unfence(spark):
    df = spark.createDataFrame([("a, b;c\r\nd,,\n e ,a",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(split_items(F.col("s"))).collect()] == [["a", "b", "c", "d", "e", "a"], [], []]
    texts = ["```json\n{\"a\": 1}\n```", "  ```\n[1]\n```  ", "```{}```", "plain", "```\n```"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(unfence(F.col("s"))).collect()] == \
        ['{"a": 1}', "[1]", "```{}```", "plain", "```\n```"]


def test_form_encoding_and_slug(spark):
    import re
    import urllib.parse
    words = ["Acme Co.", "a*b~c_d-e", "Ünïcode & Söhne/GmbH", "100% (pure)", "  ", "日本語"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = df.select(form_encode(F.col("s")), slug(F.col("s"))).collect()
    assert [r[0] for r in got] == [urllib.parse.quote_plus(w, safe="") for w in words]
    assert [r[1] for r in got] == [re.sub(r"[^\w]+|_+", "-", w.lower()).strip("-") for w in words]


def test_json_gates_reject_trailing_values(spark):
    from outreach_engine.functions.json import is_array, is_empty_value, is_nonempty_object
    texts = ['{"a":1}', '{"a":1} {}', '{"a":1} x', '{"a":1}{}', '{}', '[]', '[1] [2]', '[{"a":1}]',
             'null', '{"a":1,"a":2}', "{'a':1}", ' { "a" : [1, {"b": null}] } ', '[', '']
    df = spark.createDataFrame([(t.strip(),) for t in texts], "t string")
    got = [tuple(r) for r in df.select(is_nonempty_object(F.col("t")), is_array(F.col("t")),
                                       is_empty_value(F.col("t"))).collect()]
    assert got == [(True, False, False), (False, False, False), (False, False, False), (False, False, False),
                   (False, False, True), (False, True, True), (False, False, False), (False, True, False),
                   (False, False, True), (False, False, False), (False, False, False), (True, False, False),
                   (False, False, False), (False, False, False)]
