"""Column functions on worked edge cases, in ANSI mode and out of it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.functions import fields

DASH = "–"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [row[0] for row in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_year_span_shapes(session):
    cases = {
        "(2020)": (2020, 2020),
        f"(2020{DASH} )": (2020, 2020),
        f"(2015{DASH}2020)": (2015, 2020),
        "(2020 TV Special)": (2020, 2020),
        "(II) (1998)": (1998, 1998),
        f"(1990) (2001{DASH}2004)": (2001, 2004),
        "(1990 Video) (1995)": (1995, 1995),
        f"(2001 {DASH} 2004)": (2001, 2001),
        f"(2004{DASH}2001)": (2004, 2001),
        "(2001-2004)": (None, None),
        f"(2001{DASH}2004 TV)": (None, None),
        "1998": (None, None),
        "(II)": (None, None),
        "": (None, None),
        None: (None, None),
    }
    values = list(cases)
    got_from = one_column(session, values, lambda c: fields.year_span(c)[0])
    got_to = one_column(session, values, lambda c: fields.year_span(c)[1])
    assert list(zip(got_from, got_to)) == list(cases.values())


def test_credits(session):
    cases = {
        "Star:Una Vell|Director:\nOribel Tansworth\n": (["\nOribel Tansworth\n"], ["Una Vell"]),
        "Directors:J. R. Møl,Ása Lind,J. R. Møl": (["J. R. Møl", "Ása Lind"], None),
        "Stars:Una Vell,Una Vell ,": (None, ["Una Vell", "Una Vell ", ""]),
        "Director:Ása Lind Star:Una Vell": (["Ása Lind Star:Una Vell"], ["Una Vell"]),
        "director:Ása Lind|STARS:Una Vell": (None, None),
        "\n": (None, None),
        None: (None, None),
    }
    values = list(cases)
    directors = one_column(session, values, lambda c: fields.parse_credits(c)[0])
    stars = one_column(session, values, lambda c: fields.parse_credits(c)[1])
    assert list(zip(directors, stars)) == list(cases.values())


def test_list_json_keeps_padding_and_escapes(session):
    got = one_column(session, ['Ada," Di ",é\\x', None, ""], lambda c: fields.list_to_json(fields.distinct_items(c)))
    assert got == ['["Ada","\\" Di \\"","é\\\\x"]', None, None]


def test_parse_millions(session):
    cases = {
        "$75.47M": 75470000.0, "$ 3.0 M": 3000000.0, "0.30M": 300000.0, "41": 41000000.0, "$858.37M": 858370000.0,
        "$0.0000015M": 1.5,
        "$500K": None, "$1.5m": None, "12.50m": None, "$1,200.5M": None, "": None, None: None,
    }
    assert one_column(session, list(cases), fields.parse_millions) == list(cases.values())


def test_integer_rule(session):
    cases = {
        " 42 ": 42, "7.5": 7, "-7.9": -7, "+5": 5, "0042": 42, "12,345": None, "95 min": None, "": None,
        "3000000000": None, "n/a": None, "12a": None, "#REF!": None, None: None,
    }
    assert one_column(session, list(cases), fields.to_int) == list(cases.values())


def test_clean_text(session):
    cases = {"\nAction, Drama   ": "Action, Drama", "a\nb": "ab", "\t x \r": "\t x \r", "  y ": " y", None: None}
    assert one_column(session, list(cases), fields.clean_text) == list(cases.values())


def test_decode_json_list(session):
    cases = {
        '["Ana Lorr"," Bo Ve"]': ["Ana Lorr", " Bo Ve"],
        '[null, "b"]': [None, "b"],
        "[]": [],
        ' [ "a\\"q" ] ': ['a"q'],
        "[1,2]": None,
        '"abc"': None,
        '["a"] x': None,
        '["a",': None,
        "": None,
        None: None,
    }
    assert one_column(session, list(cases), fields.decode_json_list) == list(cases.values())


def test_strip_space_and_blank(session):
    values = ["　 Ada ", "  ", " ", None, "x"]
    assert one_column(session, values, fields.strip_space) == ["Ada", "", "", None, "x"]
    assert one_column(session, values, fields.is_blank) == [False, True, True, True, False]
