"""Exchange rate resolution from API responses and bank pages. All test data is synthetic."""

from datetime import UTC, datetime

from cardflow.rates import dated, lookups
from tests.support import make_payment, rows, table, create_transactions_df


def reply(lookup_id, body, timestamp="2003-03-03 12:00"):
    looked_up_at = datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
    return {"lookup_id": lookup_id, "looked_up_at": looked_up_at, "body": body}


def quoting(rate):
    return f'{{"rates": {{"VND": {rate}}}}}'


def board(*lines, css_class="table-responsive"):
    body = "".join(
        f"<tr><td>{'</td><td>'.join(line.split('|'))}</td></tr>" for line in lines
    )
    return f'<table class="{css_class}"><tbody>{body}</tbody></table>'


def test_rate_fallback_order(spark):
    usd_row = "USD|Dollar|1|2|25,500.50"
    cases = [
        (quoting(25000), board(usd_row), 25000.0, "api"),
        (quoting('"25000.5"'), None, 25000.5, "api"),
        (
            quoting('"25,000"'),
            board("USD|short", "EUR|Euro|1|2|3", usd_row),
            25500.5,
            "page",
        ),
        (
            quoting("NaN"),
            board("\n usd |Dollar|1|2|<b>25,400</b>", usd_row),
            25400.0,
            "page",
        ),
        (quoting(25000)[:-1], board("EUR|Euro|1|2|3"), 24000.0, "page_default"),
        (None, board("USD|Dollar|1|2|-", usd_row), 26000.0, "default"),
        (None, board(usd_row, css_class="other"), 26000.0, "default"),
        ("<html></html>", board(), 26000.0, "default"),
        ('{"rates": []}', None, 26000.0, "default"),
    ]
    responses_df = table(
        spark, "rate_replies", [reply(i, case[0]) for i, case in enumerate(cases)]
    )
    pages = [{"lookup_id": i, "html": case[1]} for i, case in enumerate(cases)]
    resolved_df = lookups.resolve_rates(
        responses_df, table(spark, "rate_pages", pages * 2)
    )
    assert rows(resolved_df.drop("looked_up_at")) == [
        (i, *case[2:]) for i, case in enumerate(cases)
    ]


def test_current_rate_uses_latest_lookup_even_if_it_failed(spark):
    def resolve_current_rate(*responses):
        empty_pages_df = table(spark, "rate_pages", [])
        return lookups.get_current_rate(
            table(spark, "rate_replies", list(responses)), empty_pages_df
        )

    earlier_response = reply(9, quoting(25009), "2003-03-02")
    assert (
        resolve_current_rate(
            earlier_response, reply(2, quoting(25002)), reply(1, quoting(25001))
        )
        == 25002
    )
    assert (
        resolve_current_rate(earlier_response, reply(1, None))
        == resolve_current_rate()
        == 26000
    )


def test_asof_conversion_never_uses_future_rate(spark):
    responses = [
        reply(1, quoting(25001)),
        reply(2, quoting(25002), "2003-03-03 12:00:00.001"),
    ]
    timestamps = [
        "2003-03-03 11:59:59",
        "2003-03-03 12:00",
        "2003-03-03 12:00:01",
        "2009-01-01",
    ]
    payments_df = create_transactions_df(spark, [make_payment(ts) for ts in timestamps])
    converted_df = dated.convert_at_asof_rate(
        payments_df, table(spark, "rate_replies", responses)
    )
    rates = [rate for _, rate in rows(converted_df.select("occurred_at", "rate"))]
    assert rates == [26000, 25001, 25002, 25002]
