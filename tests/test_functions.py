import re
import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_counts_within_tolerance,
    assert_uniform,
    create_df,
    collect_tuples,
)
from tradeloom.functions import dates, parsing
from tradeloom.functions.draws import Draws
from tradeloom.functions.identifiers import (
    compact_uuid,
    dashed_uuid,
    generate_system_id,
)
from tradeloom.functions.text import sql_literal, name_key
from tradeloom.settings import DEFAULTS, DaySpan, Settings

DRAWS = Draws(1, "test", "id")

# The malformed values are synthetic test data.
PARSER_CASES = {
    parsing.whole_number: {
        **{" 12 ": 12, "+7": 7, "-2147483648": -(2**31), "0000000000012": 12},
        **dict.fromkeys(
            ["2147483648", "12.0", "1e2", "1,250", "", " ", "12\n", "٣", None]
        ),
    },
    parsing.number: {
        **{"+7.25": 7.25, ".5": 0.5, "5.": 5.0, " 2.5E-03 ": 0.0025, "1e-999": 0.0},
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", ".", "-", "\t1", "#VALUE!"]
        ),
    },
    parsing.trade_date: {
        **{
            "03-04-69": date(2069, 3, 4),
            "3-4-70": date(1970, 3, 4),
            "02-29-00": date(2000, 2, 29),
        },
        **dict.fromkeys(
            ["02-30-24", "13-01-24", "0-1-24", " 01-02-24", "2024-03-05", "1-2-3"]
        ),
    },
    parsing.registry_time: {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2013-05-06T07:08:09.120Z": datetime(2013, 5, 6, 7, 8, 9, 120_000),
        **dict.fromkeys(
            [
                "2023-02-29T10:00:00Z",
                "2020-01-01T24:00:00Z",
                "2020-01-01T10:00:00.5Z",
                "2020-01-01",
            ]
        ),
    },
    parsing.export_time: {
        "2024-03-10 02:30:00.00001": datetime(2024, 3, 10, 2, 30, 0, 10),
        **dict.fromkeys(
            [
                "2024-03-10 02:30:00.1234567",
                "2024-03-10 02:30:60",
                "2024-03-10T02:30:00",
                "pending",
            ]
        ),
    },
}


def values(spark, column, num_rows=20_000):
    return [row[0] for row in collect_tuples(spark.range(num_rows).select(column))]


@pytest.mark.parametrize("parser", PARSER_CASES)
def test_parsers_accept_only_expected_format(spark, parser):
    cells_df = create_df(
        spark, "cell string", [(cell,) for cell in PARSER_CASES[parser]]
    )
    assert (
        dict(collect_tuples(cells_df.selectExpr("cell", parser("cell"))))
        == PARSER_CASES[parser]
    )


def test_name_key_lowercases_only_ascii(spark):
    expected_keys = {
        "A-1 Fund, L.P.": "a1fundlp",
        "ÉCOLE\tİ_K": "Écoleİk",
        "...": "",
        None: None,
    }
    names_df = create_df(spark, "name string", [(name,) for name in expected_keys])
    assert (
        dict(collect_tuples(names_df.select("name", name_key("name")))) == expected_keys
    )


def test_sql_literal_round_trips_special_characters(spark):
    text = 'it\'s \\n\t"so"'
    assert values(spark, F.expr(sql_literal(text)), 1) == [text]


def test_draws_are_uniform_and_independent(spark):
    pairs = collect_tuples(
        spark.range(50_000).select(
            F.floor(DRAWS.uniform("a") * 10), DRAWS.below("b", 7)
        )
    )
    assert_uniform(pairs, [(a, b) for a in range(10) for b in range(7)])


def test_draws_have_inclusive_bounds_and_depend_on_seed(spark):
    assert set(values(spark, DRAWS.whole_number("n", 3))) == {0, 1, 2, 3}
    assert set(values(spark, DRAWS.decimal("n", 1, places=1))) == {
        tenths / 10 for tenths in range(11)
    }
    assert values(spark, DRAWS.bits("n"), 5) != values(
        spark, Draws(2, "test", "id").bits("n"), 5
    )


def test_ids_are_well_formed_and_unique(spark):
    ids_df = spark.range(2**24 - 150_000, 2**24 + 150_000).select(
        generate_system_id("id", "BO-", 1),
        compact_uuid(DRAWS, "a"),
        dashed_uuid(DRAWS, "b"),
    )
    rows = collect_tuples(ids_df)
    assert all(len(set(column)) == 300_000 for column in zip(*rows))
    for system_id, compact_id, dashed_id in rows[::1000]:
        assert re.fullmatch("BO-[0-9A-F]{12}", system_id)
        assert (
            uuid.UUID(compact_id).hex.upper() == compact_id
            and uuid.UUID(compact_id).version == 4
        )
        assert (
            str(uuid.UUID(dashed_id)) == dashed_id and uuid.UUID(dashed_id).version == 4
        )


def test_horizon_starts_two_days_before_as_of_and_has_inclusive_bounds():
    assert DEFAULTS.horizon == DaySpan(date(2024, 6, 12), date(2024, 8, 11))
    assert len(Settings(days_ahead=0).horizon) == 1
    assert dates.months_around(date(2024, 3, 31), back=1, ahead=11) == DaySpan(
        date(2024, 2, 29), date(2025, 2, 28)
    )


def test_shift_months_preserves_time_and_clamps_to_month_end(spark):
    shifted = dates.shift_months(
        dates.timestamp_ntz_literal(datetime(2024, 3, 31, 10, 11, 12)), 11
    )
    assert values(spark, shifted, 1) == [datetime(2025, 2, 28, 10, 11, 12)]


def test_random_business_day_is_uniform_over_weekdays(spark):
    span = dates.months_around(date(2024, 6, 14), ahead=12)
    weekdays = [
        day
        for day in values(spark, dates.calendar_days(span), 1)[0]
        if day.weekday() < 5
    ]
    assert len(weekdays) == 261
    assert_uniform(
        values(spark, dates.random_business_day(DRAWS, "day", span)), weekdays
    )


def test_random_working_time_is_unaffected_by_dst_transition(spark):
    dst_start = date(2024, 3, 10)
    times = values(spark, dates.random_working_time(DRAWS, "time", F.lit(dst_start)))
    assert_uniform(
        [(time.date(), time.hour) for time in times],
        [(dst_start, hour) for hour in range(9, 18)],
    )


def test_fractional_delay_makes_boundary_days_less_likely(spark):
    times = values(
        spark,
        dates.random_time_after(
            DRAWS, "time", dates.timestamp_ntz_literal(datetime(2024, 3, 8, 18)), 1, 5
        ),
    )
    assert_counts_within_tolerance(
        [time.day for time in times], {9: 1250, 10: 5000, 11: 5000, 12: 5000, 13: 3750}
    )


def test_random_update_time_is_skewed_towards_past_year(spark):
    as_of = DEFAULTS.as_of
    times = values(
        spark,
        dates.random_update_time(
            DRAWS,
            "time",
            dates.timestamp_ntz_literal(as_of - timedelta(4 * 365)),
            as_of,
        ),
    )
    years_ago = [min((as_of.date() - time.date()).days // 365, 3) for time in times]
    assert_counts_within_tolerance(years_ago, {0: 12_500, 1: 2500, 2: 2500, 3: 2500})


def test_random_update_time_falls_between_as_of_and_future_start_date(spark):
    start = dates.timestamp_ntz_literal(datetime(2024, 6, 18, 12))
    times = values(
        spark, dates.random_update_time(DRAWS, "time", start, DEFAULTS.as_of)
    )
    assert_counts_within_tolerance(
        [time.day for time in times], {14: 2500, 15: 5000, 16: 5000, 17: 5000, 18: 2500}
    )


@pytest.mark.parametrize(
    ("day", "failing"),
    [("2024-01-01", 0.295), ("2024-01-30", 0.005), ("2024-01-31", 0), (None, 1)],
)
def test_monthly_ramp_failure_rate_depends_on_day_of_month(spark, day, failing):
    passed = values(
        spark,
        dates.passes_monthly_ramp(DRAWS, "ramp", F.lit(day).cast("timestamp_ntz")),
        200_000,
    )
    assert_counts_within_tolerance(
        passed, {True: 200_000 * (1 - failing), False: 200_000 * failing}
    )
