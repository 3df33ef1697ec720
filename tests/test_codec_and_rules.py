"""Decoding, the exact threshold, status messages and JSON round trips on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.functions.codec import encode_assessment, encode_reading, with_assessment, with_reading

READING_CASES = [
    (None, False, "null_value", None),
    ("", False, "not_object", None),
    ("null", False, "not_object", None),
    ("150000", False, "not_object", None),
    ('[{"deepNum":1}]', False, "not_object", None),
    ('{"deepNum":', False, "not_object", None),
    ("{'deepNum':1}", False, "not_object", None),
    # Made-up broken records: text behind the object, and depths with a comma.
    ('{"deepNum":1} junk', False, "not_object", None),
    ('{"deepNum":1}{"deepNum":2}', False, "not_object", None),
    ('{"deepNum":1}}', False, "not_object", None),
    ('{"deepNum":"520,5"}', False, "bad_depth", None),
    ('{"deepNum":5,"macId":"}"}\n', True, None, "5"),
    ('{"macId":"m"}', False, "missing_depth", None),
    ('{"deepNum":null}', False, "missing_depth", None),
    ('{"deepnum":1}', False, "missing_depth", None),
    ('{"macId":"m","deepNum":"abc"}', False, "bad_depth", None),
    ('{"deepNum":""}', False, "bad_depth", None),
    ('{"deepNum":true}', False, "bad_depth", None),
    ('{"deepNum":1e25}', False, "bad_depth", None),
    ('{"deepNum":100,"extra":1}', True, None, "100"),
    ('{"deepNum":1e2}', True, None, "100"),
    ('{"deepNum":"519.5"}', True, None, "519.5"),
    ('{"deepNum":5.1905E2}', True, None, "519.05"),
    ('{"deepNum":520.122999999999999999}', True, None, "520.122999999999999999"),
]


def test_reading_decode_reasons(spark):
    rows = [(i, v) for i, (v, *_rest) in enumerate(READING_CASES)]
    df = with_reading(spark.createDataFrame(rows, "i INT, value STRING")).orderBy("i").collect()
    for row, (value, valid, reason, depth) in zip(df, READING_CASES):
        assert row.is_valid is valid, value
        assert row.reason == reason, value
        assert (row.deep_num is None) == (depth is None), value
        if depth is not None:
            assert row.deep_num == Decimal(depth), value


def test_partial_object_keeps_strings(spark):
    # Made-up reading with a non-numeric depth: still an object, so its strings decode.
    df = with_reading(spark.createDataFrame([('{"macId":"AB:CD","facilityName":" 水 \\"q\\" ","deepNum":"x"}',)],
                                            "value STRING")).first()
    assert (df.mac_id, df.facility_name, df.is_valid) == ("AB:CD", ' 水 "q" ', False)


@pytest.mark.parametrize("depth,alert", [
    ("-1", True), ("0", True), ("520", True), ("520.1229", True), ("520.122999999999999999", True),
    ("520.123", False), ("520.1230", False), ("521", False), ("1000", False)])
def test_threshold_is_exact_and_strict(spark, depth, alert):
    df = spark.createDataFrame([(depth,)], "d STRING").select(F.col("d").cast("decimal(38,18)").alias("d"))
    assert df.select(rules.is_alert(F.col("d")).alias("w")).first().w is alert


def test_messages_keep_key_verbatim(spark):
    df = spark.createDataFrame([("a", True), (None, True), ("", True), (" 7 ", True), ("a", False)],
                               "key STRING, w BOOLEAN")
    got = [r.m for r in df.select(rules.warn_message(F.col("key"), F.col("w")).alias("m")).collect()]
    assert got == ["a号水位线已经超出预警标准!", "null号水位线已经超出预警标准!", "号水位线已经超出预警标准!",
                   " 7 号水位线已经超出预警标准!", "水位线安全!"]


def test_assessment_validity(spark):
    cases = [('{"isWarn":true,"deepNum":1}', True), ('{"isWarn":"true"}', False), ('{"isWarn":1}', False),
             ('{"deepNum":"abc"}', False), ('{"deepNum":null,"isWarn":null}', True), ("{}", True),
             ("42", False), (None, False), ('{"macId":"m"', False)]
    df = with_assessment(spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i INT, value STRING"))
    got = [r.is_valid for r in df.orderBy("i").collect()]
    assert got == [c[1] for c in cases]


decimals = st.decimals(min_value=Decimal("-99999999999999999999"), max_value=Decimal("99999999999999999999"),
                       places=18, allow_nan=False, allow_infinity=False)
texts = st.one_of(st.none(), st.text(max_size=20))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(texts, texts, decimals, texts), min_size=1, max_size=15))
def test_assessment_json_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "mac STRING, name STRING, depth DECIMAL(38,18), key STRING")
    warn = rules.is_alert(F.col("depth"))
    encoded = df.select("*", warn.alias("w"), rules.warn_message(F.col("key"), warn).alias("msg"))
    encoded = encoded.withColumn("value", encode_assessment(F.col("mac"), F.col("name"), F.col("depth"),
                                                            F.col("w"), F.col("msg")))
    back = with_assessment(encoded)
    bad = back.filter(~F.col("is_valid")
                      | ~F.col("mac_id").eqNullSafe(F.col("mac")) | ~F.col("facility_name").eqNullSafe(F.col("name"))
                      | (F.col("deep_num") != F.col("depth")) | (F.col("is_warn") != F.col("w"))
                      | (F.col("warn_message") != F.col("msg")))
    assert bad.count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), decimals), texts, texts), min_size=1, max_size=15))
def test_reading_json_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "depth DECIMAL(38,18), name STRING, mac STRING")
    df = df.withColumn("value", encode_reading(F.col("depth"), F.col("name"), F.col("mac")))
    back = with_reading(df)
    bad = back.filter(~F.col("deep_num").eqNullSafe(F.col("depth"))
                      | ~F.col("facility_name").eqNullSafe(F.col("name")) | ~F.col("mac_id").eqNullSafe(F.col("mac")))
    assert bad.count() == 0


def test_only_the_records_own_depth_decides_about_commas(spark):
    # Made-up values: a nested field of the same name, an escaped field name, and a comma in other text.
    values = {'{"deepNum":1,"x":{"deepNum":"1,5"}}': None, '{"deep\\u004eum":"1,5"}': "bad_depth", '{"deepNum":"1,000"}': "bad_depth",
              '{"deepNum":2,"facilityName":"7, Main Road"}': None, '{"x":{"deepNum":"1,5"}}': "missing_depth"}
    rows = with_reading(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert {r.value: r.reason for r in rows} == values
    decoded = with_assessment(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert {r.value: r.is_valid for r in decoded} == {v: reason != "bad_depth" for v, reason in values.items()}
