"""Daily profile results and shuffle behavior for normal and hot cards. All cards are synthetic."""

from datetime import date

import pytest

from cardflow.fraud import profiles
from cardflow.fraud.profiles import build_daily_profiles
from cardflow.fraud.queries import card_daily_profile
from cardflow.plain_sql import build_statement
from tests.support import (
    assert_matches_sql,
    make_payment,
    rows,
    collect_stage_metrics,
    create_transactions_df,
    generate_transactions,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(params=[0, 3, 10_000], ids=["all-busy", "some-busy", "none-busy"])
def any_card_size(request, monkeypatch):
    monkeypatch.setattr(profiles, "ROWS_PER_SALT", request.param)


def test_normal_card_rows_are_shuffled_once(spark):
    payments_df = generate_transactions(
        spark, 10_000, card="string(id % 2)", merchant_name="string(id % 997)"
    )
    stages = collect_stage_metrics(
        spark, lambda: build_daily_profiles(payments_df).collect()
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10_000 + 500


@pytest.mark.parametrize("merchant", ["'Corner Shop'", "string(id)"])
def test_hot_card_does_not_cause_task_skew(spark, merchant):
    key_expr = "string(if(id < 50000, 0, id % 50))"
    payments_df = generate_transactions(
        spark, 60_000, user=key_expr, card=key_expr, merchant_name=merchant
    )
    stages = collect_stage_metrics(
        spark, lambda: build_daily_profiles(payments_df).collect()
    )
    status_store = spark.sparkContext._jsc.sc().statusStore()
    for stage in stages:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        for task in map(tasks.apply, range(tasks.size())):
            assert task.taskMetrics().get().shuffleReadMetrics().recordsRead() < 30_000


def test_profiles_count_duplicates_and_skip_nulls(spark, any_card_size):
    payments = [make_payment("2003-03-01")] * 2
    payments += [make_payment("2003-03-01", merchant_name=None, amount=None, errors="")]
    payments += [make_payment("2003-03-08", merchant_name="", amount=-5.0)] * 2
    payments += [
        make_payment("2003-03-31", merchant_name=None, amount=40.0, is_fraud="Yes")
    ]
    payments += [
        make_payment("2003-04-01", amount=0.0),
        make_payment("2003-05-01"),
        make_payment("2003-06-01"),
    ]
    payments += [make_payment("2003-03-02", user="", card="")] * 2
    payments += [
        make_payment(user=None),
        make_payment(card=None),
        make_payment("2003-02-31"),
    ]
    payments += [make_payment(is_fraud=None), make_payment(is_fraud="no")]
    assert rows(build_daily_profiles(create_transactions_df(spark, payments))) == [
        ("", "", date(2003, 3, 2), 0, 0, 0, 0, None, None),
        ("1", "0", date(2003, 3, 1), 0, 0, 0, 0, None, None),
        ("1", "0", date(2003, 3, 8), 3, 3, 1, 1, 10.0, 7),
        ("1", "0", date(2003, 3, 31), 0, 5, 1, 2, 10.0, 23),
        ("1", "0", date(2003, 4, 1), 1, 3, 0, 1, 40.0, 1),
        ("1", "0", date(2003, 5, 1), 0, 1, 0, 1, None, 30),
        ("1", "0", date(2003, 6, 1), 0, 0, 0, 0, None, 31),
    ]
    assert build_daily_profiles(create_transactions_df(spark, [])).isEmpty()


def test_profiles_match_sql_regardless_of_salting(spark, any_card_size, awkward_dir):
    sql = build_statement("cardflow.fraud", "card_daily_profile")
    assert assert_matches_sql(card_daily_profile(spark, awkward_dir), sql, awkward_dir)


def test_usd_amounts_are_preaggregated_by_day(spark, any_card_size):
    amounts = [
        ("2003-03-01", 0.1),
        ("2003-03-02", 0.2),
        ("2003-03-02", 0.3),
        ("2003-03-03", 1.0),
    ]
    payments_df = create_transactions_df(
        spark, [make_payment(day, amount=amount) for day, amount in amounts]
    )
    means = rows(
        build_daily_profiles(payments_df).select("transaction_date", "mean_usd_30d")
    )
    assert means[-1] == (date(2003, 3, 3), (0.1 + (0.2 + 0.3)) / 3)
