"""DuckDB SQL fragments shared by the plans' reference queries."""

from __future__ import annotations

from twinarm.functions.assignment import ASSIGNMENTS
from twinarm.functions.csv_fields import NULL_TOKENS

PAGE_MATCHES_ARM = """
    ("group" = 'control' AND landing_page = 'old_page' OR "group" = 'treatment' AND landing_page = 'new_page')
"""

SECONDS = """
    CASE WHEN regexp_full_match(split_part("timestamp", ':', 1), ' *-?[0-9]{1,9}([.][0-9]{1,6})? *')
          AND regexp_full_match(split_part("timestamp", ':', 2), ' *-?[0-9]{1,9}([.][0-9]{1,6})? *')
         THEN CAST(split_part("timestamp", ':', 1)::DECIMAL(24, 6) * 60
                   + split_part("timestamp", ':', 2)::DECIMAL(24, 6) AS DECIMAL(18, 6)) END
"""

POPULATIONS = f"""
    WITH RECURSIVE
    clean AS (SELECT * FROM ab_data WHERE {PAGE_MATCHES_ARM}),
    matched AS (SELECT clean.*, country FROM clean JOIN countries USING (user_id)),
    joined AS (SELECT clean.*, country FROM clean LEFT JOIN countries USING (user_id)),
    users AS (
        SELECT *, {SECONDS} AS exact_seconds, exact_seconds::VARCHAR::DOUBLE AS session_seconds
        FROM joined
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", country, "group", converted) = 1
    )
"""

ARM_TOTALS = """
    count(*) FILTER ("group" = 'control') AS control_users,
    count(*) FILTER ("group" = 'treatment') AS treatment_users,
    coalesce(sum(converted) FILTER ("group" = 'control'), 0)::BIGINT AS control_conversions,
    coalesce(sum(converted) FILTER ("group" = 'treatment'), 0)::BIGINT AS treatment_conversions
"""

ASSIGNMENT_COUNTS = ", ".join(
    f"""count(*) FILTER ("group" = '{arm}' AND landing_page = '{page}') AS {name}"""
    for name, (arm, page) in ASSIGNMENTS.items()
)

DECISION = "CASE WHEN lift_pct_points > 0 AND p_value < 0.05 THEN 'roll_out' ELSE 'keep_old_page' END"


def first_visits_sql(events_sql: str) -> str:
    """Build a query that selects the earliest event per experiment and user."""
    return f"""
        SELECT * FROM ({events_sql})
        WHERE experiment_id IS NOT NULL AND user_id IS NOT NULL AND exposed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY exposed_at, event_id) = 1
    """


PARTICIPANTS = first_visits_sql(f"SELECT * FROM ab_feed WHERE {PAGE_MATCHES_ARM}")

LOCATED_PARTICIPANTS = f"""
    SELECT * FROM ({PARTICIPANTS})
    LEFT JOIN (SELECT user_id, min(country) AS country FROM countries GROUP BY user_id) USING (user_id)
"""


def rounded_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build SQL for a ratio of integers as a decimal, rounding half away from zero."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif({denominator}, 0)::HUGEINT"
    unscaled = (
        f"sign({num}) * ((2 * abs({num}) * {10**scale} + {denom}) // (2 * {denom}))"
    )
    return f"CAST(({unscaled})::DECIMAL(30, 0) * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Build SQL for the chi-square survival function (the regularized upper incomplete gamma function).

    Uses a series expansion near zero and a continued fraction elsewhere.
    """
    a = f"(({degrees_of_freedom}) / 2)"
    x = f"(({statistic}) / 2)"
    return f"""
        CASE WHEN {x} <= 0 OR {a} = 0 THEN 1::DOUBLE
             WHEN {x} < {a} + 1 THEN 1 - list_sum(list_transform(
                 range(400), lambda k: exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))))
             ELSE exp({a} * ln({x}) - {x} - lgamma({a})) / ({x} + 1 - {a} - list_reduce(
                 [0] || range(400, 0, -1)::DOUBLE[],
                 lambda tail, k: k * (k - {a}) / ({x} + 2 * k + 1 - {a} - tail))) END
    """


def normal_tails(z: str) -> str:
    """Build SQL for the two-sided p-value of a standard normal statistic."""
    return chi_square_tail(f"pow({z}, 2)", "1")


def zero_if_negligible(p_value: str) -> str:
    """Build SQL that replaces a p-value below 1e-12 with 0."""
    return f"if(({p_value}) < 1e-12, 0::DOUBLE, {p_value})"


def with_z_test(totals_sql: str) -> str:
    """Add the lift and its pooled z-test to a query of arm totals."""
    return f"""
        SELECT *, {normal_tails("z")} AS p_value FROM (
            SELECT * EXCLUDE (lift, pool, variance), 100 * lift AS lift_pct_points,
                   CASE WHEN variance > 0 THEN lift / sqrt(variance) END AS z
            FROM (
                SELECT *,
                       treatment_conversions / nullif(treatment_users, 0)
                           - control_conversions / nullif(control_users, 0) AS lift,
                       (control_conversions + treatment_conversions)
                           / nullif(control_users + treatment_users, 0) AS pool,
                       pool * (1 - pool) * (1 / nullif(control_users, 0) + 1 / nullif(treatment_users, 0)) AS variance
                FROM ({totals_sql})
            )
        )
    """


def with_interval(totals_sql: str) -> str:
    """Add Newcombe's 95% confidence interval to a query of arm totals."""
    z = "1.959963984540054::DOUBLE"

    def rate(arm: str) -> str:
        return f"({arm}_conversions / nullif({arm}_users, 0))"

    def squared_wilson_margin(arm: str, sign: str) -> str:
        p, n = rate(arm), f"{arm}_users::DOUBLE"
        adjusted_variance = f"({p} * (1 - {p}) / {n} + {z} * {z} / (4 * {n} * {n}))"
        error_term = f"CASE WHEN {adjusted_variance} >= 0 THEN {z} * sqrt({adjusted_variance}) END"
        return f"pow(({p} + {z} * {z} / (2 * {n}) {sign} {error_term}) / (1 + {z} * {z} / {n}) - {p}, 2)"

    def bound(sign: str, opposite_sign: str) -> str:
        margin = f"sqrt({squared_wilson_margin('treatment', sign)} + {squared_wilson_margin('control', opposite_sign)})"
        return f"100 * ({rate('treatment')} - {rate('control')} {sign} {margin})"

    return f"SELECT *, {bound('-', '+')} AS ci_low_pct_points, {bound('+', '-')} AS ci_high_pct_points FROM ({totals_sql})"


def _fields(line: str) -> str:
    return f"""
        list_transform(regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                       lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)
    """


CSV_RECORDS = f"""
    WITH headers AS (
        SELECT file_path,
               translate(lower(regexp_replace(split_part(file_path, '/', -1), '[.][^.]*$', '')), ' -', '__')
                   AS table_name,
               list_transform({_fields("header_line")}, lambda f: replace(lower(trim(f, ' ')), ' ', '_')) AS names
        FROM csv_files
    ),
    records AS (
        SELECT line_id, file_path, line_text, names,
               list_transform({_fields("line_text")}, lambda f: CASE WHEN f NOT IN {NULL_TOKENS} THEN f END) AS fields,
               len(fields) > len(names) AS has_surplus
        FROM csv_lines LEFT JOIN headers USING (file_path)
        WHERE regexp_matches(line_text, '[^\\x00-\\x20]')
    )
"""


def csv_field(name: str) -> str:
    """Build SQL that extracts a record's field by column name, using the first matching header column."""
    return f"fields[list_position(names, '{name}')]"


def csv_integer(text: str) -> str:
    """Build SQL that parses text as a 64-bit integer, returning null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS BIGINT) END"


CSV_EXPOSURE = f"""
    {csv_integer(csv_field("user_id"))} AS user_id, {csv_field("timestamp")} AS "timestamp",
    {csv_field("group")} AS "group", {csv_field("landing_page")} AS landing_page,
    {csv_integer(csv_field("converted"))} AS converted
"""

CSV_REASON = f"""
    CASE WHEN names IS NULL THEN 'no_header'
         WHEN has_surplus THEN 'surplus_fields'
         WHEN {csv_field("user_id")} IS NOT NULL AND {csv_integer(csv_field("user_id"))} IS NULL
             THEN 'bad_user_id'
         WHEN {csv_field("converted")} IS NOT NULL AND {csv_integer(csv_field("converted"))} IS NULL
             THEN 'bad_converted' END
"""
