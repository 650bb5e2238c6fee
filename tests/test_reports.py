"""Business rules for the six reports, checked against hand-calculated expected values."""

from datetime import date

import pytest
from cardflow.reports import activity, merchants, standard
from cardflow.sources.tables import history
from tests.support import make_payment, rows, create_transactions_df


def test_fraud_is_matched_to_payments_by_key(spark):
    payments = [
        make_payment(merchant_state=state) for state in ("AA", "BB", "BB", "BB", None)
    ]
    fraud_payments = [
        make_payment(merchant_state=state, is_fraud="Yes")
        for state in ("BB", "ZZ", None)
    ]
    report_df = standard.build_report_by_key(
        create_transactions_df(spark, payments + fraud_payments), "merchant_state"
    )
    assert rows(report_df) == [
        ("AA", 1, 260_000.0, 0.0, 0),
        ("BB", 3, 780_000.0, 25.0, 0),
    ]


def test_counts_failed_fraud_but_excludes_failed_payments_and_invalid_labels(spark):
    excluded = [
        make_payment(errors=""),
        *(make_payment(is_fraud=label) for label in ("no", "YES", None)),
    ]
    included = [
        make_payment(time="6:21"),
        make_payment(time="06:59:59", is_fraud="Yes", errors="PIN"),
    ]
    assert rows(
        standard.build_hour_report(create_transactions_df(spark, excluded + included))
    ) == [(6, 1, 50.0, 0)]


def test_large_amount_threshold_is_exclusive_and_null_amount_rows_are_counted(spark):
    payments = [make_payment(amount=amount) for amount in (100.0, 100.5, -50.0, None)]
    payments_df = create_transactions_df(
        spark, [*payments, make_payment(amount=None, merchant_city="Void")]
    )
    assert rows(
        standard.build_report_by_key(payments_df, "merchant_city", threshold=2_600_000)
    ) == [
        ("Springfield", 4, 3_913_000.0, 0.0, 1),
        ("Void", 1, 0.0, 0.0, 0),
    ]
    assert rows(standard.build_day_of_week_report(payments_df)) == [
        ("Monday", 5, 3_913_000.0)
    ]


def test_rolling_window_covers_current_and_six_preceding_days(spark):
    payments = [make_payment("2003-03-01"), make_payment("2003-03-01", errors="PIN")]
    payments += [make_payment("2003-03-07", amount=None), make_payment("2003-03-08")]
    counts_df = activity.with_rolling_count(create_transactions_df(spark, payments))
    counts_by_day = rows(
        counts_df.selectExpr("day(transaction_date)", "transactions_in_7d")
    )
    assert counts_by_day == [(1, 2), (1, 2), (7, 2), (8, 1)]


def test_user_flags(spark):
    frequent_payments = [
        make_payment(f"2003-03-0{day}", user="busy") for day in (1, 1, 4, 7, 7)
    ]
    sparse_payments = [
        make_payment(f"2003-03-0{day}", user="spread") for day in (1, 2, 4, 7, 8)
    ]
    # With four errors across four users, one error equals the average and is not flagged.
    frequent_payments[0]["errors"] = ""
    failed_payments = [make_payment(user="clumsy", errors="PIN", amount=None)] * 3
    other_payments = [
        make_payment(user="victim", is_fraud="Yes", errors="PIN"),
        make_payment(user=None, errors=""),
    ]
    assert rows(
        standard.build_user_report(
            create_transactions_df(
                spark,
                frequent_payments + sparse_payments + failed_payments + other_payments,
            )
        )
    ) == [
        ("busy", 5, True, False, False),
        ("clumsy", 0, False, True, False),
        ("spread", 4, False, False, False),
        ("victim", 0, False, False, True),
    ]


def test_flag_is_cleared_when_user_no_longer_exceeds_average(spark):
    earlier_payments = [make_payment(user="a", errors="PIN"), make_payment(user="b")]
    later_payments = [make_payment("2003-04-01", user="b", errors="PIN")] * 2
    assert rows(
        activity.detect_flag_changes(
            create_transactions_df(spark, earlier_payments + later_payments),
            date(2003, 3, 31),
        )
    ) == [
        ("a", "error_beyond_avg", "cleared"),
        ("b", "error_beyond_avg", "raised"),
    ]


def test_refunds_exceeding_weekly_sales_carry_forward(spark):
    amounts = {
        "2003-03-02": 10.1,
        "2003-03-03": -30.3,
        "2003-03-12": 20.2,
        "2003-04-01": 50.5,
    }
    payments_df = create_transactions_df(
        spark, [make_payment(day, amount=usd) for day, usd in amounts.items()]
    )
    settlements = rows(
        merchants.compute_weekly_settlements(payments_df).select(
            "week_start", "payout_usd", "owed_usd"
        )
    )
    assert [row[1:] for row in settlements] == [
        (10.1, 0),
        (0, 30.3),
        (0, 10.1),
        (40.4, 0),
    ]
