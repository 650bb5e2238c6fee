"""Physical plan properties that determine how the jobs scale on a large cluster."""

import pytest

from cardflow.fraud import queries as fraud
from cardflow.rates import queries as rates
from cardflow.reports import queries as reports
from cardflow.reports.standard import build_hour_report
from cardflow.sources.messages import decode
from cardflow.sources.tables import history, messages
from cardflow.transactions import Period, as_transactions
from tests.support import configured, get_executed_plan

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def final_plan(spark):
    """Yield a function that executes a DataFrame and returns its untruncated final AQE plan."""
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda df: get_executed_plan(df).rpartition("\n+- == Initial Plan ==")[0]


def test_report_uses_one_column_pruned_scan_and_one_shuffle(
    spark, final_plan, awkward_dir
):
    plan = final_plan(reports.state_report(spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert "merchant_name" not in plan and "user_id" not in plan


def test_single_day_filter_is_pushed_down(spark, final_plan, awkward_dir):
    single_day_df = Period.ending("2003-12-20", "single-day").select(
        history(spark, awkward_dir)
    )
    pushed_filters = final_plan(build_hour_report(single_day_df)).partition(
        "PushedFilters"
    )[2]
    for column, value in {"txn_year": 2003, "txn_month": 12, "txn_day": 20}.items():
        assert f"GreaterThanOrEqual({column},{value})" in pushed_filters


def test_user_report_averages_reuse_exchanges(spark, final_plan, awkward_dir):
    assert "ReusedExchange" in final_plan(reports.user_report(spark, awkward_dir))


def test_field_filters_do_not_reparse_messages(spark, final_plan, awkward_dir):
    plan = final_plan(
        build_hour_report(as_transactions(decode(messages(spark, awkward_dir))))
    )
    # Each of the two JSON parses uses one regex for infinities; the third regex is for the time.
    assert (plan.count("from_json"), plan.count("RLIKE"), plan.count("2[0-3]")) == (
        2,
        3,
        1,
    )


@pytest.mark.parametrize(
    "query",
    [
        fraud.card_testing,
        fraud.compromise_points,
        fraud.refund_matching,
        rates.convert_at_dated_rate,
        reports.rolling_7d_counts,
    ],
)
def test_raw_row_joins_are_salted(spark, final_plan, query, awkward_dir):
    plan = final_plan(query(spark, awkward_dir))
    (join_line,) = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert "_salt" in join_line
    assert "NestedLoop" not in plan and "Cartesian" not in plan
