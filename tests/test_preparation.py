"""Tests for cleaning, durations, populations and row-level reports, using hand-verifiable data."""

from __future__ import annotations

import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows, to_tuples
from twinarm.functions.durations import exact_micros, exact_seconds
from twinarm.operators import audits, reports, summaries
from twinarm.operators.cleaning import (
    clean_exposures,
    rejected_exposures,
    standardize_labels,
    with_durations,
)
from twinarm.operators.populations import deduplicate_users, weighted_outcomes
from twinarm.sources.inputs import EXPOSURE_SCHEMA, LOOKUP_SCHEMA, read_input

EXPOSURES = [
    (1, "01:00.0", "control", "old_page", 0),
    (2, "02:30.5", "control", "old_page", 1),
    (3, "10:00.0", "treatment", "new_page", 1),
    (3, "9:00.0", "treatment", "new_page", 0),
    (4, "05:15.2", "treatment", "new_page", 0),
    (5, "03:00.0", "control", "new_page", 1),
    (6, "04:00.0", "treatment", "old_page", 0),
    (7, "59:59.9", "control", "old_page", 0),
    (8, "00:00.0", "treatment", "new_page", 1),
    (9, "06:00.0", None, "old_page", 0),
]
COUNTRIES = [
    (1, "US"),
    (2, "UK"),
    (3, "US"),
    (3, "US"),
    (4, "UK"),
    (5, "CA"),
    (6, "US"),
    (8, "CA"),
    (10, "US"),
]
WEIGHTED_SCHEMA = "group string, converted bigint, timestamp string, weight bigint"


@pytest.fixture(scope="module")
def exposures(frame):
    return frame(EXPOSURES, EXPOSURE_SCHEMA)


@pytest.fixture(scope="module")
def tables(exposures, frame):
    return clean_exposures(exposures), frame(COUNTRIES, LOOKUP_SCHEMA)


def test_audits_count_rows(exposures, tables):
    assert_rows(audits.assignment_audit(exposures), [(3, 4, 1, 1)])
    control_on_new_page = audits.assignment_audit(
        exposures.filter("user_id = 5")
    ).first()
    assert control_on_new_page.asDict() == {
        "correct_old": 0,
        "correct_new": 0,
        "wrong_old": 1,
        "wrong_new": 0,
    }
    assert_rows(
        audits.arm_split(tables[0]), [(3, 4, Decimal("42.86"), Decimal("57.14"))]
    )
    totals = audits.preparation_totals(*tables)
    assert_rows(audits.duplicate_audit(totals), [(3, 1)])
    assert_rows(
        audits.population_counts(totals),
        [
            ("ab_data_clean", 7, 5, 6),
            ("countries", 9, 2, 8),
            ("joined", 9, 6, 6),
            ("users", 6, 7, 6),
        ],
    )


def test_reports_count_joined_rows(tables):
    moments = reports.joined_moments(*tables)
    assert_rows(
        reports.conversion(moments),
        [("control", 2, 1, 50), ("treatment", 6, 3, 50)],
        ordered=True,
    )
    assert_rows(
        reports.session_stats(moments),
        [
            ("control", 0, 60, 60, 60, None),
            ("control", 1, 150.5, 150.5, 150.5, None),
            (
                "treatment",
                0,
                Decimal("315.20"),
                540,
                Decimal("465.07"),
                Decimal("129.79"),
            ),
            ("treatment", 1, 0, 600, 400, Decimal("346.41")),
        ],
        ordered=True,
    )


def test_reports_avoid_join_explosion_on_key_skewed_in_both_tables(spark):
    hot_key_rows = 200_000
    user_id_expr = "greatest(id - 199999, 0) AS user_id"
    ids = spark.range(hot_key_rows + 2)
    clean = ids.selectExpr(
        user_id_expr,
        "'0:' || id % 2 * 10 AS timestamp",
        "'control' AS group",
        "id % 2 AS converted",
    )
    countries = ids.selectExpr(
        user_id_expr, "if(id < 200000, string(id % 10000), 'own') AS country"
    )

    pairs_per_country = hot_key_rows * hot_key_rows // 10_000
    expected = [(str(country), pairs_per_country) for country in range(10_000)] + [
        ("own", 2)
    ]
    moments = reports.joined_moments(clean, countries, ["country"])
    for df in (moments, weighted_outcomes(clean, countries, ["country"])):
        assert_rows(
            reports.conversion(df, ["country"]).select("country", "total_users"),
            expected,
        )
    assert_rows(
        reports.session_stats(moments),
        [("control", 0, 0, 0, 0, 0), ("control", 1, 10, 10, 10, 0)],
    )


def test_summaries_count_each_user_once(tables):
    users = deduplicate_users(*tables)
    assert_rows(
        users.filter("user_id IN (3, 7)").select("timestamp", "country"),
        [("10:00.0", "US"), ("59:59.9", None)],
    )
    assert_rows(
        summaries.group_summary(users),
        [
            ("control", 3, 1, 1 / 3, 100 / 3, 3810.4 / 3, 150.5),
            ("treatment", 3, 2, 2 / 3, 200 / 3, 915.2 / 3, 315.2),
        ],
    )
    assert_rows(
        summaries.country_lift(users),
        [
            ("UK", 100, 0, -100),
            ("US", 0, 100, 100),
            ("CA", None, 100, None),
            (None, 0, None, None),
        ],
        ordered=True,
    )


def test_union_of_clean_and_rejected_rows_equals_input(spark, rough_dir):
    exposures = read_input(spark, rough_dir, "ab_data")
    assert_rows(
        clean_exposures(exposures).union(rejected_exposures(exposures).drop("reason")),
        to_tuples(exposures),
    )


def test_deduplication_ignores_order_and_duplicates_and_is_idempotent(spark, rough_dir):
    clean = clean_exposures(read_input(spark, rough_dir, "ab_data"))
    countries = read_input(spark, rough_dir, "countries")
    users = deduplicate_users(clean, countries)
    expected = to_tuples(users)
    assert_rows(
        deduplicate_users(clean.union(clean).repartition(7), countries.repartition(3)),
        expected,
    )
    assert_rows(deduplicate_users(users, countries), expected)


def test_standardize_labels_maps_custom_groups_and_pages(frame):
    exposures = frame(
        [(1, None, "A", "v1", 0), (2, None, "B", "v2", 1), (3, None, "C", "v3", 1)],
        EXPOSURE_SCHEMA,
    )
    relabelled = standardize_labels(
        exposures,
        groups={"A": "control", "C": "treatment"},
        pages={"v1": "old_page", "v3": "new_page"},
    )
    assert_rows(
        clean_exposures(relabelled).select("user_id", "group"),
        [(1, "control"), (3, "treatment")],
    )


def test_duration_parsing_handles_valid_malformed_and_null_values(frame):
    valid = {
        "01:12:40": "72",
        "05:75.0": "375",
        "-1:58.3": "-1.7",
        " 7 : 45.3 ": "465.3",
        "0.000001:0": "0.00006",
        "999999999.999999:999999999.999999": "60999999999.999939",
    }
    malformed = [
        "",
        "431.7",
        "03:",
        ":17.2",
        "08:15,4",
        "１２:３０",
        "1:2\n",
        "\t1:2",
        "+1:2",
        "1.:2",
        "1234567890:0",
    ]
    expected = [
        *(
            (text, Decimal(seconds), float(seconds), "ok")
            for text, seconds in valid.items()
        ),
        *((text, None, None, "malformed") for text in malformed),
        (None, None, None, "missing"),
    ]
    assert_rows(
        with_durations(frame([row[:1] for row in expected], "timestamp string")),
        expected,
    )


def test_strict_durations_fail_on_malformed_text_but_not_on_null(frame):
    def parse(*texts):
        return with_durations(
            frame([(text,) for text in texts], "timestamp string"), strict=True
        ).collect()

    assert [row.session_seconds for row in parse("1:30", None)] == [90, None]
    with pytest.raises(PySparkException, match="malformed duration: --:--"):
        parse("1:30", "--:--")


def test_rates_round_half_away_from_zero_without_double_rounding(frame):
    def compute_rate(converted, conversions, row_count):
        weighted_rows = [
            ("control", converted, None, conversions),
            ("control", 0, None, row_count - conversions),
        ]
        return (
            reports.conversion(frame(weighted_rows, WEIGHTED_SCHEMA))
            .first()
            .conversion_rate_pct
        )

    assert compute_rate(1, 1, 2_000_000) == Decimal("0.0001")
    assert compute_rate(-1, 1, 2_000_000) == Decimal("-0.0001")
    assert compute_rate(1, 10**9, 2 * 10**15 + 1) == 0


@pytest.mark.parametrize(
    "seconds",
    [
        ["0", "0.005", "0.01"],
        ["-0.01", "-0.005", "0"],
        ["1.005", "2.01", "3.015"],
        ["999999999.000001", "999999999.015001", "999999999.030001"],
        ["0.1", "0.1", "0.1"],
    ],
)
def test_session_stats_round_from_exact_values(frame, seconds):
    values = list(map(Decimal, seconds))
    exact_stats = (
        min(values),
        max(values),
        statistics.mean(values),
        statistics.stdev(values),
    )
    df = frame([("control", 0, f"0:{text}", 1) for text in seconds], WEIGHTED_SCHEMA)
    expected = [stat.quantize(Decimal("0.01"), ROUND_HALF_UP) for stat in exact_stats]
    assert_rows(
        reports.session_stats(reports.duration_moments(df)), [("control", 0, *expected)]
    )


def test_session_stats_handle_decimal_overflow_in_sum_of_squares(frame):
    df = frame(
        [("control", 0, "999999999:00", 10**12), ("control", 0, "0:00", 10**12)],
        WEIGHTED_SCHEMA,
    )
    half_range = 999999999 * 30
    stats = reports.session_stats(reports.duration_moments(df)).first()
    assert stats.avg_seconds == half_range
    assert float(stats.stddev_seconds) == pytest.approx(half_range, rel=1e-11)


@pytest.mark.parametrize("copies", [10_000, 15_000, 10**18])
@pytest.mark.parametrize(
    "durations",
    [("999999999:00", "999999999:01"), ("-999999950:-0.5", "-999999950:0.5")],
)
def test_small_stddev_of_large_durations_is_exact_at_any_row_count(
    frame, durations, copies
):
    df = frame(
        [("control", 0, duration, copies) for duration in durations], WEIGHTED_SCHEMA
    )
    assert reports.session_stats(
        reports.duration_moments(df)
    ).first().stddev_seconds == Decimal("0.50")


def test_exact_micros_matches_exact_seconds(spark):
    field_template = "format_string('%d.%06d', hash(id, {0}) % 1000000000, pmod(hash({0}, id), 1000000))"
    durations = spark.range(200_000).selectExpr(
        f"{field_template.format(1)} || ' : ' || {field_template.format(2)} AS timestamp"
    )
    assert (
        durations.filter(exact_micros() == exact_seconds() * 1_000_000).count()
        == 200_000
    )
