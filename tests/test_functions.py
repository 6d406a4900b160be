"""Tests for column expressions: timestamps, exact arithmetic, strict JSON parsing and text normalisation."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.functions.jsontext import parse_json
from tallyhouse.functions.money import exact_sum, rounded_ratio, to_cents
from tallyhouse.functions.text import is_email, label, search_term, url_host, url_page
from tallyhouse.functions.times import period_start, read_time
from tests.compare import assert_rows, collect_rows


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string"):
    df = create_literal_df(spark, [[value] for value in cases], f"value {data_type}")
    assert dict(collect_rows(df.select("value", column_fn("value")))) == cases


def test_read_time_accepts_iso_formats_and_converts_to_utc(spark):
    assert_maps(
        spark,
        read_time,
        {
            "2025-06-01T10:00:00": datetime(2025, 6, 1, 10),
            "  2025-06-01 10:00:00.5 ": datetime(2025, 6, 1, 10, 0, 0, 500_000),
            "2024-02-29T23:59:59.000001Z": datetime(2024, 2, 29, 23, 59, 59, 1),
            "2025-06-01T02:00:00+05:30": datetime(2025, 5, 31, 20, 30),
            "2025-06-01T22:00:00-07:00": datetime(2025, 6, 2, 5),
        },
    )


def test_read_time_returns_null_for_invalid_timestamps(spark):
    malformed = [
        "2025",
        "2025-06-01",
        "10:00:00",
        "2025-06-01T10:00",
        "2025-6-1T10:00:00",
        "1751210342000",
        "",
        "now",
    ]
    out_of_range = [
        "2025-02-30T00:00:00",
        "2025-06-01T24:00:00",
        "2025-06-01T10:61:00",
        "0000-01-01T00:00:00",
    ]
    extra_chars = [
        fmt.format("2025-06-01T10:00:00")
        for fmt in ("{}\n", "\t{}", "{}.1234567", "{} UTC")
    ]
    assert_maps(
        spark, read_time, dict.fromkeys([*malformed, *out_of_range, *extra_chars, None])
    )


@pytest.mark.parametrize(
    "period, first_day",
    dict(
        day=date(2025, 6, 1),
        week=date(2025, 5, 26),
        month=date(2025, 6, 1),
        quarter=date(2025, 4, 1),
    ).items(),
)
def test_period_start_truncates_sunday_night_timestamp(spark, period, first_day):
    assert_maps(
        spark,
        lambda ts: period_start(ts, period),
        {datetime(2025, 6, 1, 23, 59): first_day},
        "timestamp",
    )


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounded_ratio_matches_exact_fractions(spark, places):
    rng = random.Random(places)
    just_below_half = (10**20 // 200 - 1, 10**20)
    pairs = [(1, 8), (-1, 8), (1, -8), (201, 200), (1, 20_000), (0, 5), just_below_half]
    pairs += [(rng.randint(-999, 999), rng.randint(1, 400)) for _ in range(300)]

    def divide_half_up(numerator: int, denominator: int) -> Decimal:
        unscaled = math.floor(
            abs(Fraction(numerator, denominator)) * 10**places + Fraction(1, 2)
        )
        return Decimal(unscaled if numerator * denominator >= 0 else -unscaled).scaleb(
            -places
        )

    df = create_literal_df(
        spark,
        [*pairs, (1, 0), (None, 1), (1, None)],
        "top decimal(22,0), bottom decimal(22,0)",
    )
    expected = [(divide_half_up(*pair),) for pair in pairs] + [(None,)] * 3
    assert_rows(
        df.select(rounded_ratio("top", "bottom", places)), expected, ordered=True
    )


def test_exact_sum_avoids_floating_point_precision_loss(spark):
    amounts = spark.range(0, 100_001, numPartitions=1).select(
        F.when(F.col("id") == 0, 1e14).otherwise(0.01).alias("x")
    )
    exact_total, float_total = amounts.agg(
        to_cents(exact_sum("x")), to_cents(F.sum("x"))
    ).first()
    assert exact_total == 10**14 + 1000 != float_total


def test_parse_json_returns_null_for_malformed_documents(spark):
    # Synthetic, deliberately malformed JSON documents.
    malformed = [
        '{"n": 1' + suffix
        for suffix in ("", "} x", '}{"n": 2}', "},{}", ', "x": NaN}', "}]", ", 'x': 2}")
    ]
    others = [
        '{"n": 1, "m": {"k": tru}}',
        '{"n": 1, "m": {"k": "raw\ttab"}}',
        '[{"n": 1}]',
        "null",
        "1",
        "",
        None,
    ]
    cases = {**dict.fromkeys(malformed + others), ' {"n": 1}\n': 1}
    assert_maps(
        spark, lambda text: parse_json(text, "n int, m map<string, string>")["n"], cases
    )


def test_parse_json_nulls_only_fields_with_type_mismatch(spark):
    cases = {
        f'{{"n": {value}, "s": "kept"}}': (None, "kept")
        for value in ('"7"', "1.5", "[1]", '{"s": "x"}', "1e99")
    }
    assert_maps(spark, lambda text: parse_json(text, "n bigint, s string"), cases)


def test_parse_json_can_preserve_number_formatting(spark):
    text = r'{"n": 12, "m": {"a": 12.50, "b": 1E3, "c": -0, "d": -7, "e": "say \": 1.50,\\", "f": 0.10}}'
    expected_map = {
        "a": "12.50",
        "b": "1E3",
        "c": "-0",
        "d": "-7",
        "e": 'say ": 1.50,\\',
        "f": "0.10",
    }
    whitespace_cases = {
        f'{{"m":{{"a"{colon}1.50}}}}': (None, {"a": "1.50"})
        for colon in (":", " :", "\n:\t")
    }
    cases = {text: (12, expected_map), **whitespace_cases}
    assert_maps(
        spark,
        lambda value: parse_json(value, "n int, m map<string, string>", True),
        cases,
    )


def test_label_trims_spaces_only(spark):
    assert_maps(
        spark,
        label,
        {" Desktop ": "desktop", "MOBILE\t": "mobile\t", "CAFÉ": "café", None: None},
    )


def test_is_email_requires_full_match_without_trimming(spark):
    # Synthetic email addresses.
    invalid_emails = [
        " a@b.test",
        "a@b.test\n",
        "é@b.test",
        "a@b.t",
        "a@b",
        "ab.test",
        "a@@b.test",
    ]
    assert_maps(
        spark,
        is_email,
        {"A.b+c%d@E-f.G.Test": True, **dict.fromkeys(invalid_emails, False)},
    )


def test_url_parsing_and_search_term_normalisation(spark):
    assert_maps(
        spark,
        url_host,
        {
            "https://Blog.test:8080/a": "blog.test",
            "x://a.test?to=y://b": "a.test",
            "none": "",
        },
    )
    assert_maps(spark, url_page, {"/A?x#y": "/A", "/a#y?x": "/a", "?x": ""})
    assert_maps(spark, search_term, {"\tCAFÉ \r\n Mug ": "café mug", " \n": ""})
