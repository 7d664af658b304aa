"""Test column functions against exact arithmetic and the Python standard library."""

import hashlib
import random
from fractions import Fraction

from pyspark.sql.functions import lit

from tests.support.compare import as_dicts, to_dict_by_key
from tests.support.rows import at, day
from tillhouse.functions.dates import fill_missing_dates, utc_date, utc_hour
from tillhouse.functions.keys import (
    NULL_PLACEHOLDER,
    surrogate_key,
    hash_to_uniform,
    weighted_choice,
)
from tillhouse.functions.money import allocate_cents, from_cents, to_cents
from tillhouse.functions.text import ascii_lower, sql_literal
from tillhouse.session import create_local_df


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def compute_exact_allocation(total, part, whole):
    if not whole:
        return 0
    if total is None or part is None:
        return None
    share = Fraction(total * part, whole)
    return int(share + Fraction(1 if share > 0 else -1, 2))


def test_allocate_cents_matches_exact_arithmetic_across_magnitudes(spark):
    rng = random.Random(1)
    cases = [
        tuple(rng.randint(-bound, bound) for _ in range(3))
        for bound in (4, 10**5, 10**13)
        for _ in range(300)
    ]
    cases += [
        (1, 10**13, 2 * 10**13 + 1),
        (2**31 - 1, 2**31 - 1, 2),
        (None, 1, 1),
        (1, None, 1),
        (None, None, None),
    ]
    df = create_local_df(spark, cases, "total long, part long, whole long")
    for row in as_dicts(
        df.withColumn("share", allocate_cents(df.total, df.part, df.whole))
    ):
        assert row.pop("share") == compute_exact_allocation(**row), row


def test_amounts_round_trip_through_cents(spark):
    amounts = [0.07, 0.29, 1.15, -4.35, 8.2, 1234567890123.45]
    df = create_local_df(spark, [(amount,) for amount in amounts], "amount double")
    assert [
        row[0] for row in df.select(from_cents(to_cents("amount"))).collect()
    ] == amounts


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    timestamps = [
        at("2025-11-02 04:29:59"),
        at("2025-08-01 00:00"),
        at("1969-12-31 23:59:59.999999"),
    ]
    df = create_local_df(spark, [(ts,) for ts in timestamps], "time timestamp")
    assert as_dicts(
        df.select(utc_date("time").alias("day"), utc_hour("time").alias("hour"))
    ) == [
        {"day": ts.date(), "hour": ts.replace(minute=0, second=0, microsecond=0)}
        for ts in timestamps
    ]


def test_missing_dates_are_filled_with_zero(spark):
    daily_df = create_local_df(
        spark, [(day("2024-03-01"), 7), (day("2024-02-28"), 5)], "day date, orders long"
    )
    filled = to_dict_by_key(fill_missing_dates(daily_df, "day"), "day", "orders")
    assert filled == {day("2024-02-28"): 5, day("2024-02-29"): 0, day("2024-03-01"): 7}


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    df = create_local_df(
        spark, [("é", 1), ("", 1), (None, 1)], "name string, number long"
    )
    keys = [row[0] for row in df.select(surrogate_key("name", "number")).collect()]
    assert keys == [md5("é-1"), md5("-1"), md5(f"{NULL_PLACEHOLDER}-1")]


def test_hash_to_uniform_is_reproducible_without_spark(spark):
    draws = to_dict_by_key(
        spark.range(-2, 20).withColumn("draw", hash_to_uniform("segment", "id")),
        "id",
        "draw",
    )
    assert draws == {n: int(md5(f"segment:{n}")[:8], 16) / 2**32 for n in range(-2, 20)}


def test_weighted_choice_upper_bound_is_inclusive(spark):
    draws_df = create_local_df(
        spark, [(0.0,), (0.7,), (0.9,), (0.91,), (1.5,)], "draw double"
    )
    choices_df = draws_df.select(
        weighted_choice(draws_df.draw, {"a": 0.7, "b": 0.2, "c": 0.1})
    )
    assert [row[0] for row in choices_df.collect()] == ["a", "a", "b", "c", "c"]


def test_ascii_lower_only_lowercases_ascii_letters(spark):
    assert spark.range(1).select(ascii_lower(lit("AÉKZ"))).first()[0] == "aÉKz"


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\n \\' \"100%\"\n"
    assert spark.sql(f"SELECT {sql_literal(text)}").first()[0] == text
