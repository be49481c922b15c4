"""Edge-case tests for column expressions. All emails and malformed records are synthetic."""

import hashlib
import itertools
from datetime import date, datetime

from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType

from duebook.functions import dates, masking, numbers, records
from duebook.functions.accounts import account_id, customer_uid
from duebook.functions.ledger import past_due_bucket
from duebook.sources.literals import create_literal_df
from tests.comparing import get_final_plan


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_literal_df(spark, [[value] for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(
            zip(expected, apply_column_function(spark, column_fn, expected, data_type))
        )
        == expected
    )


def test_parse_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    valid = {
        text: date.fromisoformat(text)
        for text in ("2024-02-29", "0001-01-01", "1582-10-10")
    }
    invalid = [
        None,
        "",
        "2025-02-29",
        "0000-01-01",
        "2025-1-01",
        " 2025-01-01",
        "2025-01-01\n",
    ]
    invalid += [
        "20250101",
        "2025-01-01 00:00:00",
        "+2025-01-01",
        "２０２５-01-01",
        "2025-13-01",
    ]
    assert_maps(spark, dates.parse_date, valid | dict.fromkeys(invalid))


def test_is_date_rejects_malformed_dates_without_regex(spark):
    def is_valid_date(text):
        try:
            return date.fromisoformat(text).isoformat() == text
        except ValueError:
            return False

    # Generate synthetic inputs by replacing, doubling or dropping any two characters of one date.
    replacements = ["", "11", *"013-+T \t\x7fé２"]
    candidates = set()
    for i, j in itertools.combinations(range(10), 2):
        characters = list("2024-02-29")
        for characters[i], characters[j] in itertools.product(replacements, repeat=2):
            candidates.add("".join(characters))
    df = spark.createDataFrame([(text,) for text in candidates], "text string")
    valid_df = df.filter(dates.is_date("text"))
    assert {text for (text,) in valid_df.collect()} == set(
        filter(is_valid_date, candidates)
    )
    assert "RLIKE" not in get_final_plan(valid_df)


def test_month_index_converts_to_month_end(spark):
    expected = {
        date(2024, 2, 1): date(2024, 2, 29),
        date(2025, 12, 31): date(2025, 12, 31),
    }
    assert_maps(
        spark, lambda day: dates.month_end(dates.month_index(day)), expected, "date"
    )


def test_epoch_conversions_ignore_session_time_zone_dst_gap(cluster_like):
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 7)
    seconds = int((dst_gap_time - datetime(1970, 1, 1)).total_seconds())
    expected_micros = {
        str(dst_gap_time): seconds * 1_000_000 + 7,
        "1969-12-31 23:59:59.999999": -1,
    }
    assert_maps(cluster_like, dates.epoch_micros, expected_micros, "timestamp_ntz")
    expected_timestamps = {seconds: dst_gap_time.replace(microsecond=0)}
    assert_maps(cluster_like, dates.from_epoch_seconds, expected_timestamps, "bigint")


def test_to_cents_rounds_decimal_value_half_up(spark):
    expected = {
        0.29: 29,
        1.005: 101,
        -1.005: -101,
        2.675: 268,
        0.0149: 1,
        float("inf"): None,
    }
    assert_maps(spark, numbers.to_cents, expected, "double")


def test_aging_buckets_have_inclusive_upper_bounds(spark):
    expected = {
        -3: "current",
        0: "current",
        1: "1-30",
        30: "1-30",
        31: "31-60",
        90: "61-90",
    }
    assert_maps(spark, past_due_bucket, expected | {91: "91+", None: None}, "int")


def test_mask_email_redacts_local_part(spark):
    expected = {
        "ann@mail.example": "a***@mail.example",
        "no-at-sign": "n***",
        "a@b@c": "a***@b@c",
        "😀x@é": "😀***@é",
        "@x": "@***@x",
        " ": " ***",
        "": None,
        None: None,
    }
    assert_maps(spark, masking.mask_email, expected)


def test_birth_date_mask_keeps_four_characters_and_hash_uses_raw_bytes(spark):
    expected = {"1990-05-17": "1990-01-01", "05/17/1990": "05/1-01-01", "": None}
    assert_maps(spark, masking.mask_birth_date, expected)
    assert_maps(
        spark,
        masking.salted_hash,
        {" É": hashlib.sha256(" É".encode()).hexdigest(), "": None},
    )


def test_uids_round_trip_across_bigint_range(spark):
    ids = [0, -1, 2**63 - 1, -(2**63)]
    assert (
        apply_column_function(
            spark, lambda key: account_id(customer_uid(key)), ids, "bigint"
        )
        == ids
    )


def test_split_record_enforces_strict_csv_quoting(spark):
    expected = {
        "a, b,": ["a", " b", ""],
        '"a,b","""",""': ["a,b", '"', ""],
        '"two\nlines",\\': ["two\nlines", "\\"],
        "": [""],
        'a"b,c': None,
        '"a"b,c': None,
        'a,"b': None,
        'a, "b"': None,
    }
    assert_maps(spark, records.split_record, expected)


def test_split_record_handles_very_long_quoted_fields(spark):
    line = '"' + 'x""' * 200_000 + '"' + "," * 50_000
    [fields] = apply_column_function(spark, records.split_record, [line])
    assert fields == ['x"' * 200_000] + [""] * 50_000


def test_is_number_accepts_only_plain_decimals_in_range(spark):
    invalid = dict.fromkeys(
        ["", " 7", "+7", "7.", ".5", "1e3", "NaN", "٧", "7\n"], False
    )
    integers = {"007": True, "-2147483648": True, "2147483648": False, "7.0": False}
    assert_maps(
        spark, lambda text: records.is_number(text, IntegerType()), invalid | integers
    )
    doubles = {"7": True, "-7.50": True}
    assert_maps(
        spark, lambda text: records.is_number(text, DoubleType()), invalid | doubles
    )
