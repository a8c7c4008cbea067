"""Check that every plan with a reference SQL query returns the same result as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    require_generated_data,
    write_inputs,
)
from twinarm.plans.registry import PLANS

ORDERED_PLANS = {
    "arm_split_by_country",
    "conversion_by_arm",
    "conversion_by_country",
    "country_counts",
    "country_lift",
    "country_summary",
    "session_stats",
    "session_stats_by_country",
    "time_on_page",
    "time_on_page_by_country",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir, tmp_path_factory):
    """Yield futures for the selected comparisons, which run concurrently because each uses only one core."""
    data_dirs = {
        "rough": rough_dir,
        "empty": write_inputs(tmp_path_factory.mktemp("empty"), {}),
    }

    def compare(name, data):
        data_dir = data_dirs.get(data) or require_generated_data("sf0.001")
        assert_matches_sql(
            PLANS[name](spark, data_dir),
            REFERENCE_SQL[name],
            data_dir,
            ordered=name in ORDERED_PLANS,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["generated", "rough", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_plan_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
