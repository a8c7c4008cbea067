"""Pearson's chi-square test of independence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import INTEGER_DECIMAL_TYPE
from twinarm.functions.distributions import chi_square_p_value
from twinarm.scratch import checkpoint_dataframe

# Maps each test name to the variable that is cross-tabulated with country.
COUNTRY_TESTS = {
    "country_vs_group_balance": "group",
    "country_vs_conversion_rate": "converted",
}


def _chi_square_from_counts(counts: DataFrame, row_var: str, col_var: str) -> DataFrame:
    """Test two variables for independence, given their frequencies in a `count` column.

    The contingency table stays sparse. An empty cell contributes exactly its expected count to the statistic,
    so together the empty cells contribute the grand total minus the expected counts of the non-empty cells.
    """
    cells = (
        counts.dropna(subset=[row_var, col_var])
        .groupBy(row_var, col_var)
        .agg(F.sum("count").alias("observed"))
    )
    column_totals = cells.groupBy(col_var).agg(F.sum("observed").alias("in_column"))
    margins = {
        "in_row": F.sum("observed").over(Window.partitionBy(row_var)),
        "in_table": cells.agg(F.sum("observed")).scalar(),
    }
    cells = cells.join(column_totals, col_var).withColumns(margins)

    row_total, col_total, n = (
        F.col(name).cast("double") for name in ("in_row", "in_column", "in_table")
    )
    expected = row_total * col_total / n
    deviation = F.abs(F.col("observed") - expected)
    n_decimal = F.max("in_table").cast(INTEGER_DECIMAL_TYPE)
    empty_cell_weight = n_decimal * n_decimal - F.sum(
        F.col("in_row").cast(INTEGER_DECIMAL_TYPE) * F.col("in_column")
    )
    pearson = F.sum(deviation * deviation / expected) + empty_cell_weight / F.max(n)

    # All cells of a 2x2 table have the same absolute deviation, so any one of them determines the statistic.
    cell_variance = expected * ((n - row_total) / n) * ((n - col_total) / n)
    yates = F.max(
        F.try_divide(F.pow(F.greatest(deviation - 0.5, F.lit(0.0)), 2), cell_variance)
    )

    dof = F.when(
        F.count("*") > 0,
        (F.count_distinct(row_var) - 1) * (F.count_distinct(col_var) - 1),
    )
    chi2 = F.when(dof == 0, 0.0).when(dof == 1, yates).otherwise(pearson)
    return cells.agg(chi2.alias("chi2"), dof.alias("degrees_of_freedom")).select(
        "chi2",
        chi_square_p_value(F.col("chi2"), F.col("degrees_of_freedom")).alias("p_value"),
        "degrees_of_freedom",
    )


def independence_test(users: DataFrame, row_var: str, col_var: str) -> DataFrame:
    """Return one row with `chi2`, `p_value` and `degrees_of_freedom` for two variables, or nulls for empty input.

    Users with a null in either variable are dropped, and Yates' correction is applied to 2x2 tables.
    Pass the low-cardinality variable as `col_var`.
    """
    return _chi_square_from_counts(
        checkpoint_dataframe(users.groupBy(row_var, col_var).count()), row_var, col_var
    )


def country_tests(users: DataFrame) -> DataFrame:
    """Test whether the arms are balanced across countries and whether conversion depends on country."""
    counts = checkpoint_dataframe(
        users.groupBy("country", *COUNTRY_TESTS.values()).count()
    )
    balance_test, conversion_test = (
        _chi_square_from_counts(counts, "country", variable).select(
            F.lit(name).alias("test"), "*"
        )
        for name, variable in COUNTRY_TESTS.items()
    )
    return balance_test.unionByName(conversion_test)
