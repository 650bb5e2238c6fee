"""Entity resolution for merchant name variants, which split a business across report rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    trim,
)

from cardflow.functions.labels import all_not_null
from cardflow.functions.text import normalize_unicode, normalize_whitespace
from cardflow.operators.graph import connected_components
from cardflow.operators.joins import lookup_join
from cardflow.workspace import materialize

# Legal entity suffixes, which do not help identify a business.
LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "inc",
    "jsc",
    "limited",
    "llc",
    "ltd",
    "plc",
)

# In shorter names, one-letter differences are too common to be treated as typos.
MIN_TYPO_LENGTH = 8

_STORE_NUMBER_PATTERN = r"(?s)(?:#\s*|\s(?:no\.?|store|branch)\s*)([0-9]+).*"
_LEGAL_SUFFIX_PATTERN = rf"(?: (?:and )?(?:{'|'.join(LEGAL_FORMS)}))+\z"


def map_spelling_variants(transactions: DataFrame) -> DataFrame:
    """Map names that differ in case, whitespace or Unicode form to their most frequent spelling."""
    normalized_name = normalize_whitespace(
        lower(normalize_unicode(col("merchant_name"), "NFC"))
    )
    spellings = (
        transactions.filter(all_not_null("merchant_name"))
        .groupBy("merchant_name")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", normalized_name)
    )
    spellings = materialize(spellings, "spellings")
    canonical_names = spellings.groupBy("folded").agg(
        _most_frequent("merchant_name").alias("canonical_name"),
        count("*").alias("variant_count"),
    )
    mapped = lookup_join(spellings, canonical_names, ["folded"])
    return mapped.select(
        "merchant_name", "canonical_name", "row_count", "variant_count"
    )


def resolve_businesses(transactions: DataFrame) -> DataFrame:
    """Resolve each merchant name to a business, named after its most frequent spelling.

    Names are normalized to a *stem* by removing accents, case, punctuation, the store number and
    any text after it, a trailing city and legal suffixes. Names with the same stem and most frequent
    category match regardless of location. Stems that are equal after deleting a letter from either
    or both match as typos, but only if category, most frequent city and store number also agree.

    Columns: `merchant_name`, `business_name`, `match` ('self', 'same_stem' or 'similar_stem'),
    `row_count`, and the business's `name_count` and `business_row_count`.
    """
    names = materialize(_normalize_names(transactions), "names")
    components = connected_components(
        _build_match_keys(names), "merchant_name", "evidence"
    )
    members = lookup_join(names, components, ["merchant_name"])
    businesses = members.groupBy("component").agg(
        _most_frequent("struct(merchant_name, stem)").alias("head"),
        count("*").alias("name_count"),
        F.sum("row_count").alias("business_row_count"),
    )
    return lookup_join(members, businesses, ["component"]).selectExpr(
        "merchant_name",
        "head.merchant_name AS business_name",
        """CASE WHEN merchant_name = head.merchant_name THEN 'self'
                WHEN stem = head.stem THEN 'same_stem' ELSE 'similar_stem' END AS match""",
        "row_count",
        "name_count",
        "business_row_count",
    )


def _normalize_names(transactions: DataFrame) -> DataFrame:
    """Return each name's `row_count`, `stem`, `store_number`, and top `category` and `city`."""
    names = (
        transactions.filter(all_not_null("merchant_name"))
        .groupBy("merchant_name", "mcc", "merchant_city")
        .agg(count("*").alias("row_count"))
        .groupBy("merchant_name")
        .agg(
            _most_frequent("mcc").alias("category"),
            _most_frequent("merchant_city").alias("city"),
            F.sum("row_count").alias("row_count"),
        )
    )
    normalized = names.withColumns(
        {
            "stem": _normalize_text("merchant_name"),
            "city": _words(_normalize_text("city")),
        }
    )
    stem_without_city = expr(
        "if(endswith(stem, ' ' || city), left(stem, length(stem) - length(city) - 1), stem)"
    )
    return (
        normalized.withColumn(
            "store_number", regexp_extract("stem", _STORE_NUMBER_PATTERN, 1)
        )
        .withColumn("stem", _words(regexp_replace("stem", _STORE_NUMBER_PATTERN, "")))
        .withColumn(
            "stem", regexp_replace(stem_without_city, _LEGAL_SUFFIX_PATTERN, "")
        )
        .withColumn("stem", expr("if(stem = '', merchant_name, stem)"))
    )


def _build_match_keys(names: DataFrame) -> DataFrame:
    """Build match keys (`evidence`) per `merchant_name`; names sharing any key are one business."""
    # Names that never have a category fall back to the most frequent category for their stem.
    stem_categories = names.groupBy("stem").agg(
        _most_frequent("category").alias("usual_category")
    )
    categorized = lookup_join(names, stem_categories, ["stem"]).withColumn(
        "category", coalesce("category", "usual_category")
    )
    exact_keys = categorized.select(
        "merchant_name", _encode_match_key("category", "stem")
    )

    # The last deletion index is past the end of the stem, so the full stem is also included.
    deletion_hash = expr("xxhash64(left(stem, i) || substring(stem, i + 2))").alias(
        "shortened"
    )
    fuzzy_keys = (
        categorized.filter(
            f"length(stem) >= {MIN_TYPO_LENGTH} AND stem NOT RLIKE '[0-9]'"
        )
        .filter(all_not_null("city"))
        .withColumn("i", expr("explode(sequence(0, length(stem)))"))
        .select(
            "merchant_name",
            _encode_match_key("category", "city", "store_number", deletion_hash),
        )
    )
    return exact_keys.unionByName(fuzzy_keys)


def _encode_match_key(*columns: Column | str) -> Column:
    return to_json(struct(*columns)).alias("evidence")


def _most_frequent(value_expr: str) -> Column:
    """Aggregate to the non-null value with the highest `row_count`, taking the smallest on ties."""
    candidate = f"named_struct('rank', -row_count, 'value', {value_expr})"
    return expr(f"min({candidate}) FILTER (WHERE {value_expr} IS NOT NULL)")["value"]


def _normalize_text(column: str) -> Column:
    decomposed = lower(normalize_unicode(col(column), "NFKD"))
    return regexp_replace(regexp_replace(decomposed, r"[\p{M}'’]", ""), "&", " and ")


def _words(text: Column) -> Column:
    return trim(regexp_replace(text, r"[^\p{L}\p{N}]++", " "))
