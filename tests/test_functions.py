import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerflow.functions import cleaning
from layerflow.functions.dates import brasilia_date, utc_date
from layerflow.functions.feed import json_kinds, line_kind, record_of, rescued_by_schema, rescued_outside, strip_bom
from layerflow.functions.hashing import row_hash_of


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_row_hash_skips_nulls_and_never_null(spark):
    rows = [("a", None, "b"), ("a", "b", None), (None, None, None)]
    got = _one(spark, row_hash_of(["x", "y", "z"]), rows, "x string, y string, z string")
    assert got[0] == got[1] == "8e4350bbfbeaae12c71013d7e16e6603"
    assert got[2] == "d41d8cd98f00b204e9800998ecf8427e"


def test_clean_phone_edges(spark):
    rows = [("+1 (555) 010-2030",), ("055-1",), ("n/a",), ("9" * 20,), (None,), ("",)]
    got = _one(spark, cleaning.phone_digits(F.col("p")), rows, "p string")
    assert got == [15550102030, 551, None, None, None, None]


def test_clean_url_edges(spark):
    rows = [(" HTTP://WWW.Site.example/A_b?x=1 ",), ("???",), (None,)]
    got = _one(spark, cleaning.clean_url(F.col("u")), rows, "u string")
    assert got == ["http://www.site.example/abx1", "", None]


@settings(max_examples=25, deadline=None)
@given(st.text(max_size=30))
def test_clean_url_is_idempotent(spark, text):
    once = _one(spark, cleaning.clean_url(F.col("u")), [(text,)], "u string")[0]
    twice = _one(spark, cleaning.clean_url(F.lit(once)), [(text,)], "u string")[0]
    assert once == twice


def test_site_key(spark):
    rows = [("https://www.a.example/",), ("http://a.example",), ("www.",), (None,)]
    got = _one(spark, cleaning.site_key(F.col("u")), rows, "u string")
    assert got == ["a.example", "a.example", None, None]


def _python_kind(line):
    s = line[1:] if line.startswith("﻿") else line
    if s.strip() == "":
        return "blank"
    try:
        value = json.loads(s)
    except ValueError:
        return "bad"
    return "record" if isinstance(value, dict) else "bad"


# Made-up landed lines for the test, including broken and non-object JSON.
ODD_LINES = [
    '﻿{"id": "a", "n": 1}', '{"id": "b"}', "", "   ", "\t", "null", "[]", "42", '"text"',
    '{"id": "c", "name": "cut', '{"a": 1} trailing', '[{"id": "d"}]', "{}", '{"id": null}', "{broken}",
]


def test_line_kind_matches_python_json(spark):
    rows = [(i, v) for i, v in enumerate(ODD_LINES)]
    got = _one(spark, line_kind(strip_bom("v")), rows, "i int, v string")
    assert got == [_python_kind(v) for v in ODD_LINES]


def test_rescued_outside_keeps_line_order(spark):
    rows = [('{"id": "a", "tags": ["x", "y"], "updated_at": "2025-01-01"}',), ('{"id": "b"}',)]
    got = _one(spark, rescued_outside(record_of(F.col("v"))[0]), rows, "v string")
    assert got[0] == '{"tags":"[\\"x\\",\\"y\\"]","updated_at":"2025-01-01"}'
    assert got[1] is None


def test_rescued_by_schema(spark):
    declared = {"id": "string", "longitude": "double"}
    rows = [('{"id": "a", "longitude": "12.5", "extra": 3, "gone": null}',), ('{"id": "b", "longitude": 1.5}',),
            ('{"id": ["x"], "longitude": true}',)]
    got = _one(spark, rescued_by_schema(record_of(F.col("v"))[0], json_kinds(F.col("v")), declared), rows, "v string")
    assert got[0] == '{"longitude":"12.5","extra":"3"}'
    assert got[1] is None
    assert got[2] == '{"id":"[\\"x\\"]","longitude":"true"}'


def test_brasilia_day_boundary(spark):
    rows = [(dt.datetime(2024, 1, 1, 2, 59, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 1, 1, 3, 0, 0, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r[0] for r in df.select(brasilia_date(F.col("ts"))).collect()]
    assert got == [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    got = [r[0] for r in df.select(utc_date(F.col("ts"))).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 1)]


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_utc_date_ignores_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_date(F.col("ts"))).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_lines_are_one_object_with_values_as_written(spark):
    """Deliberately odd JSON lines, made up for the test."""
    from layerflow.functions import feed
    from layerflow.sources.pages import body_records

    bad = ['{"a":1}}', '{"a":1} {"b":2}', '{"id":"x"} ,{}', "{'id':'x'}", '{"id":']
    good = '{"id":"say \\"-1.50\\" 7","latitude":1.50,"longitude":-1e5,"it\'s":2.0,"*":"x","tags":[1.0,"b"],"n":null}'
    rows = spark.createDataFrame([(v,) for v in [*bad, good]], "value string")
    kinds = [r.k for r in rows.select(feed.line_kind(rows.value).alias("k")).collect()]
    assert kinds == ["bad"] * len(bad) + ["record"]
    got = feed.parse_records(rows).collect()
    assert [(r.id, r.latitude, r.longitude) for r in got] == [('say "-1.50" 7', "1.50", "-1e5")]
    import json

    assert json.loads(got[0]._rescued_data) == {"it's": "2.0", "*": "x", "tags": '[1.0,"b"]'} | (
        {"n": None} if "n" in json.loads(got[0]._rescued_data) else {}
    )
    bodies = spark.createDataFrame([('{"message":"x"}',), ('[{"id":"a"}] junk',), ('[{"id":"a"}]',)], "body string")
    assert [r.n and len(r.n) for r in bodies.select(body_records("body").alias("n")).collect()] == [None, None, 1]


def test_numbers_keep_their_text_at_any_depth(spark):
    """Made-up lines, some with the character that marks numbers while a line is parsed."""
    mark = "\uf8ff"
    lines = {
        '{"a":1.50,"l":[1.50,1e5,{"x":-0.10}],"o":{"y":1e5}}': {"a": "1.50", "l": '[1.50,1e5,{"x":-0.10}]', "o": '{"y":1e5}'},
        f'{{"a":"{mark}12","b":["{mark}3",4.0]}}': {"a": f"{mark}12", "b": f'["{mark}3",4.0]'},
        '{"a":"\\uf8ff1","b":"\\\\uf8ff1"}': {"a": f"{mark}1", "b": "\\uf8ff1"},
        '{"a":01}': None, '{"a":NaN}': None, '{"a":1},{}] , {}': None,
    }
    got = _one(spark, record_of(F.col("v")), [(v,) for v in lines], "v string")
    assert [r[0] if r else None for r in got] == list(lines.values())
