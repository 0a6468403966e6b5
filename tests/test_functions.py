import itertools
import random
import re
import sys
from datetime import date
from fractions import Fraction

import numpy as np
from pyspark.sql.functions import col, explode, lit, sequence

from tallyward.functions.months import (
    financial_year_label,
    financial_year_start,
    parse_period_month,
    utc_day,
)
from tallyward.functions.numbers import Ratio, finite_number, whole_number
from tallyward.functions.rates import within_target_pct
from tallyward.functions.text import WHITESPACE, normalize_text
from tallyward.session import configured
from tests.builders import parse_utc_timestamp, table


def evaluate_expression(spark, data_type, values, expression):
    return dict(
        table(spark, f"x {data_type}", [(value,) for value in values])
        .select("x", expression)
        .collect()
    )


def parse_exact_long(text):
    text = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    number = Fraction(text)
    return (
        int(number) if number.denominator == 1 and -(2**63) <= number < 2**63 else None
    )


def round_half_away_from_zero(number):
    return int(abs(number) + Fraction(1, 2)) * (1 if number >= 0 else -1)


def test_whole_number_matches_exact_arithmetic(spark):
    integers = ["", "0", "07", "120", "9007199254740993", str(2**63 - 1), str(2**63)]
    fractions = ["", ".", ".0", ".5", ".250", "." + "0" * 30 + "1", "." + "9" * 30]
    exponents = ["", "e0", "E+03", "e-1", "e-40", "e31", "e"]
    texts = [
        "".join(parts)
        for parts in itertools.product(["", "-", "+"], integers, fractions, exponents)
    ]
    texts += [
        "1,234",
        "12d",
        "1f",
        "0x10",
        "NaN",
        "inf",
        "Infinity",
        "<5",
        "1 2",
        "--1",
        "1_000",
    ]
    texts += [f"{space}12{space}" for space in WHITESPACE]
    assert evaluate_expression(spark, "string", texts, whole_number("x")) == {
        text: parse_exact_long(text) for text in texts
    }


def test_finite_number_preserves_fractional_part(spark):
    expected = {
        "12.5": 12.5,
        " 1e3\t": 1000.0,
        "NaN": None,
        "inf": None,
        "12d": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, "string", expected, finite_number("x")) == expected
    )


def test_rate_rounding_matches_numpy(spark):
    pairs_df = spark.range(1, 2001).select(
        col("id").alias("att"), explode(sequence(lit(0), "id")).alias("over")
    )
    result = (
        pairs_df.withColumn("rate", within_target_pct(col("att"), col("over")))
        .toArrow()
        .to_pandas()
    )
    assert np.array_equal(
        result.rate, ((result.att - result.over) / result.att * 100).round(1)
    )


def test_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (n, d)
        for n in [*range(-60, 60), 10**15 + 5, -(10**15) - 5]
        for d in (1, 2, 3, 8, 10, 40, 200)
    ]
    ratio = Ratio(col("n"), col("d"))
    rows = (
        table(spark, "n bigint, d bigint", pairs)
        .select("n", "d", ratio.whole(), ratio.rounded(2))
        .collect()
    )
    for n, d, rounded_int, rounded_2dp in rows:
        assert rounded_int == round_half_away_from_zero(Fraction(n, d))
        assert (
            rounded_2dp == float(round_half_away_from_zero(Fraction(100 * n, d))) / 100
        )


def test_ratio_with_zero_denominator_is_null(spark):
    ratio = Ratio(lit(5), col("id"))
    result_df = spark.range(1).select(
        ratio.value(), ratio.whole(), ratio.rounded(1), *ratio.sort_key()
    )
    assert set(result_df.first()) == {None}


def test_ratio_sort_key_is_exact_beyond_double_precision(spark):
    rng, base_denominator = random.Random(3), 10**15
    pairs = [
        (sign * (700 * (base_denominator + k) + 1), base_denominator + k)
        for k in range(20)
        for sign in (1, -1)
    ]
    pairs += [(rng.randint(-9, 9), rng.randint(1, 9)) for _ in range(100)]
    sorted_rows = (
        table(spark, "n bigint, d bigint", pairs)
        .orderBy(*Ratio(col("n"), col("d")).sort_key())
        .collect()
    )
    assert [Fraction(*pair) for pair in sorted_rows] == sorted(
        Fraction(*pair) for pair in pairs
    )


def test_parse_period_month(spark):
    april = date(2023, 4, 1)
    valid = [
        "X-APRIL-2023",
        "x-april-2023-REVISED",
        "-April-2023v2",
        " a\nb-APRIL-20235\t",
    ]
    invalid = [
        "X-APR-2023",
        "X-APRIL-23",
        "X-Y-APRIL-2023",
        "X- APRIL-2023",
        "X-APRIL- 2023",
        "X-APRIL-+202",
    ]
    invalid += [
        "APRIL-2023",
        "X-APRIL",
        "APRIL",
        "X-APRIL-0000",
        "2023-04-01",
        "TOTAL",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, april) | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, "string", expected, parse_period_month("x"))
        == expected
    )


def test_financial_year_label(spark):
    expected = {
        date(2024, 3, 1): "2023-24",
        date(2024, 4, 1): "2024-25",
        date(2000, 1, 1): "1999-00",
    }
    assert (
        evaluate_expression(
            spark, "date", expected, financial_year_label(financial_year_start("x", 4))
        )
        == expected
    )


def test_utc_day_ignores_session_time_zone(spark):
    timestamps_df = table(
        spark,
        "x timestamp",
        [
            (parse_utc_timestamp("2024-01-01 00:00"),),
            (parse_utc_timestamp("1969-12-31 23:59:59.5"),),
        ],
    )
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        assert [row[0] for row in timestamps_df.select(utc_day("x")).collect()] == [
            date(2024, 1, 1),
            date(1969, 12, 31),
        ]


def test_normalize_text_strips_only_leading_and_trailing_unicode_whitespace(spark):
    information_separators = {chr(code) for code in range(0x1C, 0x20)}
    assert (
        set(WHITESPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode))))
        - information_separators
    )
    expected = {
        f"{WHITESPACE}côte  d'or{WHITESPACE}": "CÔTE  D'OR",
        WHITESPACE: "",
        None: None,
    }
    assert (
        evaluate_expression(spark, "string", expected, normalize_text("x")) == expected
    )
