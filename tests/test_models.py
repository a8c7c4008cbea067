"""Compare the logistic regression models with dense reference fits that use one row per user."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from tests.support import (
    LARGE_EXPERIMENT_COUNTS,
    assert_rows,
    require_generated_data,
    users_from_counts,
)
from twinarm.jobs.analysis import train_and_score
from twinarm.operators import models
from twinarm.plans import models as plans
from twinarm.plans.common import read_users
from twinarm.sources.catalog import read_table

USER_SCHEMA = "country string, group string, converted bigint, session_seconds double"
ARMS = ("control", "treatment")


def fit_dense_reference_model(
    users: pd.DataFrame, *, minutes: bool = False, interaction: bool = False
) -> list[tuple]:
    """Fit a logistic regression by damped Newton's method on the full design matrix, with dummy-coded countries."""
    users = users[
        users.converted.isin([0, 1]) & (users.session_seconds.notna() | (not minutes))
    ]
    users = users.groupby("country").filter(
        lambda pdf: len(pdf[["group", "converted"]].drop_duplicates()) == 4
    )
    treated = users.group == "treatment"
    columns = {"Intercept": treated | True, "C(group)[T.treatment]": treated}
    for country in sorted(users.country.unique(), key=str.encode)[1:]:
        columns[f"C(country)[T.{country}]"] = users.country == country
        if interaction:
            columns[f"C(group)[T.treatment]:C(country)[T.{country}]"] = treated & (
                users.country == country
            )
    if minutes:
        columns["session_minutes"] = users.session_seconds / 60

    design = pd.DataFrame(columns).to_numpy(float)
    outcome = users.converted.to_numpy(float)
    coefs = np.zeros(len(columns))
    for _ in range(200):
        fitted = np.exp(-np.logaddexp(0, -design @ coefs))
        covariance = np.linalg.inv(design.T * (fitted * (1 - fitted)) @ design)
        coefs += covariance @ design.T @ (outcome - fitted) / 2
    standard_errors = np.sqrt(covariance.diagonal())
    p_values = [math.erfc(abs(z) / math.sqrt(2)) for z in coefs / standard_errors]
    return [
        (*term, len(users)) for term in zip(columns, coefs, standard_errors, p_values)
    ]


def test_regression_summary_for_large_experiment(spark):
    summary = models.regression_summary(
        users_from_counts(spark, LARGE_EXPERIMENT_COUNTS)
    )
    expected = [
        ("group_only", -0.014997, 0.189655, 212780.6032),
        ("group_plus_country", -0.014952, 0.190994, 212781.3971),
        ("group_country_interaction", -0.067140, 0.196778, 212782.9420),
    ]
    assert_rows(summary.withColumn("aic", F.round("aic", 4)), expected, tolerance=5e-7)


def test_country_models_match_dense_fits(spark, rough_dir):
    users = read_users(spark, rough_dir)
    assert_rows(
        models.logit_group_country(users), fit_dense_reference_model(users.toPandas())
    )
    assert_rows(
        models.logit_interaction(users),
        fit_dense_reference_model(users.toPandas(), interaction=True),
    )


@pytest.mark.parametrize("data", ["generated", "rough"])
def test_duration_model_matches_dense_fit(spark, rough_dir, data):
    folder = rough_dir if data == "rough" else require_generated_data("sf0.001")
    expected = fit_dense_reference_model(
        read_users(spark, folder).toPandas(), minutes=True
    )
    assert_rows(plans.logit_with_duration(spark, folder), expected)


def test_duration_model_recovers_from_overshooting_on_outlier_sessions(frame):
    rng = random.Random(3)
    rows = [(country, arm, 1, 30.0) for country in "AB" for arm in ARMS]
    rows += [
        (rng.choice("AB"), rng.choice(ARMS), 0, float(rng.randrange(60)))
        for _ in range(400)
    ]
    rows += [
        ("A", "control", 1, 600.0),
        ("B", "control", 1, 900.0),
        ("A", "treatment", 0, 500.0),
    ]
    users = frame(rows, USER_SCHEMA)
    assert_rows(
        models.logit_with_duration(users),
        fit_dense_reference_model(users.toPandas(), minutes=True),
    )


def test_duration_model_is_numerically_stable_with_extreme_outlier(frame):
    rng = random.Random(0)
    rows = [
        (
            "A",
            rng.choice(ARMS),
            int(rng.random() < 0.2),
            round(rng.expovariate(1 / 600), 1),
        )
        for _ in range(500)
    ]
    for converted in (0, 1):
        users = frame([*rows, ("A", "control", converted, 6e6)], USER_SCHEMA)
        assert_rows(
            models.logit_with_duration(users),
            fit_dense_reference_model(users.toPandas(), minutes=True),
        )


def test_country_model_matches_mllib_with_extreme_opposing_effects(spark):
    users = users_from_counts(
        spark, {"A": (900, 1, 40, 39), "B": (30, 29, 500, 2), "C": (700, 3, 800, 790)}
    )
    formula = RFormula(
        formula="converted ~ group + country", stringIndexerOrderType="alphabetDesc"
    )
    fit = GeneralizedLinearRegression(family="binomial", tol=1e-10).fit(
        formula.fit(users).transform(users)
    )
    term = (
        models.logit_group_country(users)
        .where(F.col("term") == models.ARM_TERM)
        .first()
    )
    assert (term.coef, term.std_err) == pytest.approx(
        (fit.coefficients[0], fit.summary.coefficientStandardErrors[0])
    )


@pytest.mark.parametrize(
    "seconds",
    [
        pytest.param(lambda country, treated, converted: 60, id="constant"),
        pytest.param(
            lambda country, treated, converted: 0.1 * country + 0.2 * treated,
            id="repeats the factors",
        ),
        pytest.param(
            lambda country, treated, converted: 100 * country + 7 * treated + converted,
            id="rising",
        ),
        pytest.param(
            lambda country, treated, converted: -converted * country,
            id="falling with ties",
        ),
    ],
)
def test_duration_model_returns_no_rows_without_unique_finite_fit(
    frame, caplog, seconds
):
    rows = [
        (
            str(country),
            arm,
            converted,
            round(float(seconds(country, treated, converted)), 6),
        )
        for country in range(3)
        for treated, arm in enumerate(ARMS)
        for converted in (0, 1)
    ]
    assert models.logit_with_duration(frame(rows, USER_SCHEMA)).isEmpty()
    assert "no unique finite fit" in caplog.text


def test_duration_model_is_finite_when_separable_per_cell_but_not_globally(frame):
    offsets = {
        ("A", "control"): 0,
        ("A", "treatment"): 600,
        ("B", "control"): 600,
        ("B", "treatment"): 0,
    }
    rows = [
        (*cell, outcome, offset + 60.0 * outcome)
        for cell, offset in offsets.items()
        for outcome in (0, 1)
    ]
    users = frame(rows, USER_SCHEMA)
    assert_rows(
        models.logit_with_duration(users),
        fit_dense_reference_model(users.toPandas(), minutes=True),
    )


def test_duration_model_returns_no_rows_for_empty_input(frame):
    assert models.logit_with_duration(frame([], USER_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("cells", "problem"),
    [((5, 2, 0, 0), "empty"), ((5, 2, 4, 4), "perfectly separated")],
)
def test_empty_or_perfectly_separated_arm_is_logged(spark, caplog, cells, problem):
    assert models.logit_group(users_from_counts(spark, {"US": cells})).isEmpty()
    assert f"the treatment arm is {problem}" in caplog.text


def test_excluded_countries_are_reported(spark, caplog):
    users = users_from_counts(
        spark, {"US": (50, 5, 50, 9), "FJ": (3, 0, 4, 1), "MT": (3, 1, 0, 0)}
    )
    assert {row.n_obs for row in models.logit_group_country(users).collect()} == {100}
    assert "'FJ'" in caplog.text and "'MT'" in caplog.text and "'US'" not in caplog.text
    reasons = models.countries_left_out(users).select("country", "reason")
    assert_rows(reasons, [("FJ", "one_outcome_in_an_arm"), ("MT", "empty_arm")])


def test_non_convergence_is_logged_and_returns_no_estimates(spark, rough_dir, caplog):
    users = read_users(spark, rough_dir)
    assert models.logit_group_country(users, max_steps=1).isEmpty()
    assert models.logit_with_duration(users, max_steps=1).isEmpty()
    assert (
        models.logit_per_experiment(users.withColumn("experiment_id", F.lit(1)), 1)
        .first()
        .group_coef
        is None
    )
    assert caplog.text.count("did not converge") == 3


def test_single_country_adds_no_coefficients(spark):
    result = models.nested_model_tests(
        users_from_counts(spark, {"US": (50, 5, 50, 9)})
    ).where("added_terms <> 'group'")
    assert_rows(result, [("country", 0, 0, 1, 100), ("interaction", 0, 0, 1, 100)])


def test_saved_scores_sum_to_observed_conversions_per_arm_and_country(spark, schema):
    users = users_from_counts(
        spark, {"US": (50, 5, 50, 9), "UK": (30, 10, 40, 8), "FJ": (3, 0, 4, 1)}
    )
    scores = train_and_score(users, schema).toPandas()
    scores["own"] = scores.p_control.where(
        scores.group == "control", scores.p_treatment
    )
    assert scores.groupby("group").own.sum().to_dict() == pytest.approx(
        {"control": 15, "treatment": 17}
    )
    assert scores.dropna().groupby("country").own.sum().to_dict() == pytest.approx(
        {"US": 14, "UK": 18}
    )
    assert read_table(spark, "conversion_model", schema=schema).count() == 2
    assert read_table(spark, "conversion_scores", schema=schema).count() == 177


@pytest.mark.parametrize(
    "model", [models.logit_group_country, models.logit_with_duration]
)
def test_long_list_of_excluded_countries_is_saved_in_full(spark, caplog, model):
    excluded = {f"{'a long name ' * 9}{i}": (1, 0, 1, 0) for i in range(100)}
    model(
        users_from_counts(spark, {"US": (9, 3, 9, 4), **excluded}).selectExpr(
            "*", "user_id % 2 * 1d AS session_seconds"
        )
    )
    path = caplog.text.partition("left out of the model: 100, all listed in ")[
        2
    ].partition(",")[0]
    assert {row.country for row in spark.read.parquet(path).collect()} == set(excluded)
