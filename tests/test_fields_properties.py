"""Column functions against plain-Python statements of the same rules, on generated text.

Each generated example is a batch of strings evaluated in one Spark job.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import fields

ASCII_SPACE = " \t\n\x0b\f\r"
UNICODE_SPACE = ASCII_SPACE + "\x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
    "    　"
DASH = "–"

# Characters the rules care about, plus a few others, so that matches are common.
ALPHABET = "0123456789+-.,$M mK()" + DASH + "|:abDirectoS\"\\\n\t \xa0é"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=60)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [row[0] for row in df.orderBy("i").select(expr(F.col("v"))).collect()]


def int_rule(text):
    if text is None:
        return None
    match = re.fullmatch(f"[{ASCII_SPACE}]*([+-]?[0-9]+)(\\.[0-9]+)?[{ASCII_SPACE}]*", text)
    if not match:
        return None
    value = int(match.group(1))
    return value if -(2**31) <= value < 2**31 else None


def millions_rule(text):
    if text is None:
        return None
    bare = "".join(ch for ch in text if ch not in "$M" and ch not in UNICODE_SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", bare):
        return None
    return float(Decimal(bare) * 1000000)


def year_rule(text):
    if text is None:
        return (None, None)
    closed = re.search(r"\(([0-9]{4})" + DASH + r"([0-9]{4})\)", text)
    if closed:
        return (int(closed.group(1)), int(closed.group(2)))
    for pattern in (r"\(([0-9]{4})\)", r"\(([0-9]{4})" + DASH + f"[{ASCII_SPACE}]*\\)",
                    r"\(([0-9]{4})[" + ASCII_SPACE + r"][^)]*\)"):
        found = re.search(pattern, text)
        if found:
            return (int(found.group(1)), int(found.group(1)))
    return (None, None)


def segment_rule(text, labels):
    if text is None:
        return None
    best = None
    for label in labels:
        for found in re.finditer(re.escape(label) + r"([^|]+)", text):
            if best is None or found.start() < best[0]:
                best = (found.start(), found.group(1))
            break
    return best[1] if best else None


def list_rule(segment):
    if not segment:
        return None
    items = []
    for item in segment.split(","):
        if item not in items:
            items.append(item)
    return items


def same_escapes(text):
    """JSON text with the hex digits of \\u escapes in one case (either case is valid JSON)."""
    return None if text is None else re.sub(r"\\u[0-9A-Fa-f]{4}", lambda m: m.group(0).lower(), text)


@SETTINGS
@given(values=texts)
def test_integer_rule(spark, values):
    assert evaluate(spark, values, fields.to_int) == [int_rule(v) for v in values]


@SETTINGS
@given(values=texts)
def test_parse_millions(spark, values):
    assert evaluate(spark, values, fields.parse_millions) == [millions_rule(v) for v in values]


@SETTINGS
@given(values=texts)
def test_year_span(spark, values):
    got_from = evaluate(spark, values, lambda c: fields.year_span(c)[0])
    got_to = evaluate(spark, values, lambda c: fields.year_span(c)[1])
    assert list(zip(got_from, got_to)) == [year_rule(v) for v in values]


@SETTINGS
@given(values=texts)
def test_credit_segments_and_lists(spark, values):
    directors = evaluate(spark, values, fields.directors_segment)
    assert directors == [segment_rule(v, ("Directors:", "Director:")) for v in values]
    lists = evaluate(spark, values, lambda c: fields.distinct_items(fields.directors_segment(c)))
    assert lists == [list_rule(segment_rule(v, ("Directors:", "Director:"))) for v in values]


@SETTINGS
@given(lists=st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=6)), max_size=4)),
                      min_size=1, max_size=40))
def test_json_lists_round_trip(spark, lists):
    encoded = [None if items is None else json.dumps(items, ensure_ascii=False, separators=(",", ":")) for items in lists]
    assert evaluate(spark, encoded, fields.decode_json_list) == lists
    plain = [None if items is None or None in items else items for items in lists]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(plain)], "i INT, v ARRAY<STRING>")
    got = [row[0] for row in df.orderBy("i").select(fields.list_to_json("v")).collect()]
    want = [None if items is None else json.dumps(items, ensure_ascii=False, separators=(",", ":")) for items in plain]
    assert [same_escapes(g) for g in got] == [same_escapes(w) for w in want]


@SETTINGS
@given(values=texts)
def test_decode_rejects_what_is_not_a_string_array(spark, values):
    def rule(text):
        if text is None:
            return None
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        ok = isinstance(parsed, list) and all(item is None or isinstance(item, str) for item in parsed)
        return parsed if ok else None

    candidates = [v if v is None else f'["{v}"]' if i % 2 else v for i, v in enumerate(values)]
    assert evaluate(spark, candidates, fields.decode_json_list) == [rule(v) for v in candidates]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet=UNICODE_SPACE + "ab ", max_size=6)), min_size=1,
                       max_size=40))
def test_strip_and_blank(spark, values):
    assert evaluate(spark, values, fields.strip_space) == [None if v is None else v.strip(UNICODE_SPACE) for v in values]
    assert evaluate(spark, values, fields.is_blank) == [v is None or v.strip(UNICODE_SPACE) == "" for v in values]
