"""Experiment arms, their landing pages, and column expressions for validating assignments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)

OLD_PAGE = "old_page"
NEW_PAGE = "new_page"
PAGES = (OLD_PAGE, NEW_PAGE)

# The four (arm, page) combinations, keyed by the name of their audit count column.
ASSIGNMENTS = {
    "correct_old": (CONTROL, OLD_PAGE),
    "correct_new": (TREATMENT, NEW_PAGE),
    "wrong_old": (CONTROL, NEW_PAGE),
    "wrong_new": (TREATMENT, OLD_PAGE),
}


def in_arm(arm: str) -> Column:
    """Return whether the row's `group` exactly matches `arm`."""
    return F.col("group") == arm


def matches_assignment(arm: str, page: str) -> Column:
    """Return whether the row's `group` is `arm` and its `landing_page` is `page`."""
    return in_arm(arm) & (F.col("landing_page") == page)


def page_matches_arm() -> Column:
    """Return whether the row's `landing_page` is the expected page for its arm."""
    return matches_assignment(CONTROL, OLD_PAGE) | matches_assignment(
        TREATMENT, NEW_PAGE
    )


def page_for_arm() -> Column:
    """Return the expected page for the row's `group`."""
    return F.when(in_arm(CONTROL), OLD_PAGE).when(in_arm(TREATMENT), NEW_PAGE)


def arm_for_page() -> Column:
    """Return the expected arm for the row's `landing_page`."""
    page = F.col("landing_page")
    return F.when(page == OLD_PAGE, CONTROL).when(page == NEW_PAGE, TREATMENT)


def rejection_reason() -> Column:
    """Return the reason the row is rejected during cleaning, or null if it is valid."""
    group = F.col("group")
    page = F.col("landing_page")
    return (
        F.when(group.isNull() | page.isNull(), "missing_label")
        .when(~group.isin(*ARMS), "unknown_group")
        .when(~page.isin(*PAGES), "unknown_page")
        .when(~page_matches_arm(), "page_mismatch")
    )


def assignment_counts() -> list[Column]:
    """Return a row count aggregate for each (arm, page) combination."""
    return [
        F.count_if(matches_assignment(arm, page)).alias(name)
        for name, (arm, page) in ASSIGNMENTS.items()
    ]
