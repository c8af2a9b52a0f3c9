"""Tests for the column-level parsing and aggregate functions."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit, struct

from quayside.functions import urls
from quayside.functions.aggregates import ordered_list, multiply_exact, strict_sum
from quayside.functions.calendar import (
    month_number,
    month_sort_keys,
    seconds_between,
    to_moment,
)
from quayside.functions.delimited import split_fields
from quayside.functions.values import (
    MISSING_TOKENS,
    is_malformed_number,
    present,
    to_number,
    cast_to_type,
)


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_parses_numbers(spark):
    cases = {
        "1,5": "1.5",
        ",5": "0.5",
        "7,": "7",
        " -0,25 ": "-0.25",
        "+1.234": "1.234",
        "1,5E-2": "0.015",
        "2e+003": "2000",
        "0,00000000005": "1e-10",
        "-0,00000000005": "-1e-10",
        "0,000000000049": "0",
        "999999999999999999,9999999999": "999999999999999999.9999999999",
        "0e999": "0",
        "1e-999999999999": "0",
    }
    assert apply_to_texts(spark, to_number, cases) == {
        text: Decimal(n) for text, n in cases.items()
    }


def test_distinguishes_malformed_numbers_from_missing_values(spark):
    malformed = [
        "1.234,5",
        "abc",
        " ",
        ".",
        "1e",
        "1 0",
        "\t1",
        "1\n",
        "١",
        "Infinity",
        "1d",
    ]
    malformed += ["1e18", "999999999999999999,99999999995", "1e999999999999", " NA"]
    actual = apply_to_texts(
        spark, is_malformed_number, [*malformed, *MISSING_TOKENS, None]
    )
    assert [text for text, is_malformed in actual.items() if is_malformed] == malformed


def test_only_exact_missing_tokens_become_null(spark):
    non_missing = [" ", "na", "Null", " NA", "none"]
    actual = apply_to_texts(spark, present, [*MISSING_TOKENS, *non_missing])
    assert [text for text in actual.values() if text is not None] == non_missing


def test_parses_integers(spark):
    cases = {
        "7": 7,
        "007": 7,
        "-3": -3,
        " 4 ": 4,
        "7,0": None,
        "7.0": None,
        "3000000000": None,
    }
    assert apply_to_texts(spark, lambda text: cast_to_type(text, "int"), cases) == cases


def test_parses_timestamps(spark):
    invalid = [
        "31/02/2018 10:00:00",
        "29/02/2019 00:00:00",
        "01/01/2018 24:00:00",
        "01/01/2018",
    ]
    invalid += [
        "1/01/2018 10:00:00",
        "01/01/2018 10:00:60",
        "01/01/2018 10:00:00 ",
        None,
    ]
    cases = {
        "29/02/2020 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
        "04/11/2018 00:30:00": datetime(2018, 11, 4, 0, 30),
        **dict.fromkeys(invalid),
    }
    assert apply_to_texts(spark, to_moment, cases) == cases


def test_seconds_between_ignores_dst_transitions(spark):
    def seconds_until_next_noon(text):
        return seconds_between(to_moment(text), to_moment(lit("04/11/2018 12:00:00")))

    assert list(
        apply_to_texts(spark, seconds_until_next_noon, ["03/11/2018 12:00:00"]).values()
    ) == [86_400]


def test_parses_month_numbers(spark):
    cases = {"1": 1, "03": 3, "12": 12, "Fev": 2, "DEZ": 12}
    cases |= dict.fromkeys(["0", "00", "13", "010", " 3", "março", "an f", "", None])
    assert apply_to_texts(spark, month_number, cases) == cases


def test_month_sort_order(spark):
    expected = [
        None,
        "1a",
        "Mar",
        "abr",
        "0",
        "00",
        "2",
        "003",
        "03",
        "3",
        "10",
        "9" * 50,
    ]
    df = spark.createDataFrame([(month,) for month in reversed(expected)], "mes string")
    assert [
        row.mes for row in df.orderBy(*month_sort_keys(col("mes"))).collect()
    ] == expected


def test_splits_delimited_fields(spark):
    cases = {
        "a;;b;": ["a", "", "b", ""],
        '"x;y";"q""r";""': ["x;y", 'q"r', ""],
        '" a\nb ";c\\;"\\"': [" a\nb ", "c\\", "\\"],
        'a;"never closed;b': ["a", '"never closed;b'],
        '"' + 'x""' * 50_000 + '";z': ['x"' * 50_000, "z"],
    }
    assert apply_to_texts(spark, split_fields, cases) == cases


def test_resolves_urls_and_detects_archives(spark):
    def resolve_link(href):
        url = urls.build_link_url(lit("https://example.org/ea"), href)
        return struct(
            url, urls.last_segment(url), urls.is_archive_name(urls.last_segment(url))
        )

    cases = {
        "../txt/a.zip": ("https://example.org/ea/txt/a.zip", "a.zip", True),
        "../../a.zip?v=2": ("https://example.org/ea/../a.zip?v=2", "a.zip?v=2", True),
        "./a.ZIP": ("https://example.org/ea/a.ZIP", "a.ZIP", False),
        "/a.zip/": ("https://example.org/ea/a.zip/", "", False),
        "": ("https://example.org/ea", "ea", False),
    }
    assert apply_to_texts(spark, resolve_link, cases) == cases


def test_ordered_list_keeps_order_and_nulls_and_strict_sum_propagates_nulls(spark):
    rows = [
        (1, 3, "a", 1),
        (1, 1, "b", 2),
        (1, 2, None, 3),
        (1, 4, "b", 4),
        (2, 1, "c", None),
    ]
    rows.append((2, 2, "d", 5))
    df = spark.createDataFrame(
        rows, "id int, seq int, code string, weight int"
    ).repartition(3)
    totals_df = df.groupBy("id").agg(ordered_list("code", "seq"), strict_sum("weight"))
    assert sorted(totals_df.collect()) == [
        (1, ["b", None, "a", "b"], 10),
        (2, ["c", "d"], None),
    ]


def test_multiply_exact_preserves_decimal_scale(spark):
    def triple(text):
        return multiply_exact(text.cast("decimal(38,10)"), lit(3).cast("bigint")).cast(
            "string"
        )

    cases = {
        "-1.0000000001": "-3.0000000003",
        "111111111111111111111111.9999999999": "333333333333333333333335.9999999997",
    }
    assert apply_to_texts(spark, triple, cases) == cases
