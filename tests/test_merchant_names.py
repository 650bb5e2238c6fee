"""Tests for resolving merchant name variants to businesses. All names are fictional."""

from cardflow.quality.merchant_names import resolve_businesses, map_spelling_variants
from cardflow.sources.tables import history
from tests.support import make_payment, rows, create_transactions_df


def make_merchant_payments(name, count=1, **overrides):
    return [make_payment(merchant_name=name, **overrides)] * count


def test_merges_outlets_legal_suffixes_and_typos_but_not_unrelated_merchants(
    spark, spread_out
):
    name_variants = {
        "Marlow's Café": ("self", make_merchant_payments("Marlow's Café", 9)),
        " MARLOWS  CAFE": (
            "same_stem",
            make_merchant_payments(" MARLOWS  CAFE", mcc=None),
        ),
        "Marlow's Café #12": (
            "same_stem",
            make_merchant_payments("Marlow's Café #12", 3, merchant_city="Dale"),
        ),
        "Marlow's Café #7 till 2": (
            "same_stem",
            make_merchant_payments("Marlow's Café #7 till 2"),
        ),
        "Marlow's Café & Co., Inc.": (
            "same_stem",
            make_merchant_payments("Marlow's Café & Co., Inc."),
        ),
        "Marlow's Café - Dale": (
            "same_stem",
            make_merchant_payments("Marlow's Café - Dale", merchant_city="DALE"),
        ),
        "Marlwo's Café": ("similar_stem", make_merchant_payments("Marlwo's Café")),
        "Marlow Café": ("similar_stem", make_merchant_payments("Marlow Café")),
    }
    unrelated_payments = [
        *make_merchant_payments("Marlow's Café #99", mcc="7000"),
        *make_merchant_payments("Barlow's Café", merchant_city="Elsewhere"),
        *make_merchant_payments("Harlow's Café #31"),
        *make_merchant_payments("Ada Fuel", merchant_city=None),
        *make_merchant_payments("Ida Fuel", merchant_city=None),
        *make_merchant_payments("Terminal 21 Diner"),
        *make_merchant_payments("Terminal 22 Diner"),
        *make_merchant_payments("商店 #1"),
        *make_merchant_payments("#1"),
        *make_merchant_payments("#2"),
        *make_merchant_payments(""),
    ]
    payments = [
        row
        for _, variant_payments in name_variants.values()
        for row in variant_payments
    ]
    result = rows(
        resolve_businesses(
            create_transactions_df(
                spark, payments + unrelated_payments + make_merchant_payments(None)
            )
        )
    )
    assert result == sorted(
        [
            (
                name,
                "Marlow's Café",
                match_type,
                len(variant_payments),
                len(name_variants),
                len(payments),
            )
            for name, (match_type, variant_payments) in name_variants.items()
        ]
        + [
            (row["merchant_name"], row["merchant_name"], "self", 1, 1, 1)
            for row in unrelated_payments
        ]
    )


def test_spelling_variants_resolve_to_same_business(spark, sample_dir):
    sample_df = history(spark, sample_dir)
    business_by_name = dict(
        rows(resolve_businesses(sample_df).select("merchant_name", "business_name"))
    )
    canonical_by_name = dict(
        rows(map_spelling_variants(sample_df).select("merchant_name", "canonical_name"))
    )
    assert business_by_name.keys() == canonical_by_name.keys()
    assert all(
        business_by_name[name] == business_by_name[canonical_by_name[name]]
        for name in canonical_by_name
    )
    assert all(
        business_by_name[business] == business for business in business_by_name.values()
    )


def test_all_null_names_return_no_rows(spark):
    assert (
        rows(
            resolve_businesses(
                create_transactions_df(spark, make_merchant_payments(None))
            )
        )
        == []
    )
