"""An exact Jaccard self-join of sets that never compares all pairs or holds a large set in a row.

It uses prefix, length and position filters (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection", 2008) with longer prefixes for larger sets (Wang, Li and Feng, "Can
We Beat the Prefix Filtering?", 2012).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, lit, sort_array, struct, xxhash64

from cardflow.operators.joins import lookup_join
from cardflow.operators.ranking import with_running_totals
from cardflow.workspace import materialize

# Sets that share an element are joined in tiles of about this size, one task per tile.
SETS_PER_TILE = 2000

# Sets up to this size may have frequent elements even in their prefix, so join on element pairs.
SMALL_SET_THRESHOLD = 12


def find_similar_sets(
    memberships: DataFrame,
    min_similarity: Fraction,
    min_size: int = 1,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least `min_similarity`.

    `memberships` has distinct rows of `name` and `element`. The result has `name_a` (the name that
    sorts first), `name_b`, `shared` and `similarity`.

    Each set's elements are sorted by ascending frequency. Similar sets must overlap in their
    prefixes, so candidate generation skips the most frequent elements, which would match nearly
    every pair.
    """
    ranked = rank_elements_by_frequency(memberships, min_size)
    candidates = generate_candidate_pairs(
        ranked, min_similarity, min_size, sets_per_tile
    )
    small_set_elements = ranked.selectExpr("name AS small", "element")
    large_set_elements = ranked.selectExpr("name AS large", "element")
    candidate_elements = lookup_join(candidates, small_set_elements, ["small"])
    return (
        lookup_join(
            candidate_elements, large_set_elements, ["large", "element"], "left_semi"
        )
        .groupBy("small", "large", "sizes")
        .agg(count("*").alias("shared"))
        .filter(f"shared >= {_min_overlap_sql('sizes', min_similarity)}")
        .selectExpr(
            "least(small, large) AS name_a",
            "greatest(small, large) AS name_b",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
    )


def rank_elements_by_frequency(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return shared elements with `frequency`, set `size` and inclusive suffix length `rest`."""
    frequencies = memberships.groupBy("element").agg(count("*").alias("frequency"))
    with_frequency = lookup_join(memberships, frequencies, ["element"]).withColumn(
        "n", lit(1)
    )
    ranked = (
        with_running_totals(with_frequency, ["frequency", "element"], ["n"], ["name"])
        .selectExpr(
            "name",
            "element",
            "frequency",
            "n_total AS size",
            "n_total - n_before AS rest",
        )
        .filter(f"size >= {min_size} AND frequency > 1")
    )
    return materialize(ranked, "ranked-sets")


def generate_candidate_pairs(
    ranked: DataFrame,
    min_similarity: Fraction,
    min_size: int,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return candidate pairs as the set names `small` and `large` and their combined `sizes`.

    `ranked` is the output of `rank_elements_by_frequency`. Two small sets must share two prefix
    elements, unless their required overlap is one. For other pairs, the prefixes must share a
    quarter of the required overlap.
    """
    same_size_overlap = _min_overlap_sql("2 * size", min_similarity)
    min_size_overlap = _min_overlap_sql(f"size + {min_size}", min_similarity)
    min_overlap = (
        f"greatest({_ceil_product_sql('size', min_similarity)}, {min_size_overlap})"
    )
    required_overlap = _min_overlap_sql("sizes", min_similarity)

    can_match_large_set = (
        f"size >= {_ceil_product_sql(str(SMALL_SET_THRESHOLD + 1), min_similarity)}"
    )
    smaller = ranked.filter(_in_prefix_sql("rest", same_size_overlap)).filter(
        f"{can_match_large_set} OR {same_size_overlap} = 1"
    )
    larger = ranked.filter(_in_prefix_sql("rest", min_overlap)).filter(
        f"size > {SMALL_SET_THRESHOLD} OR {min_overlap} = 1"
    )
    element_candidates = (
        _join_on_shared_elements(smaller, larger, min_similarity, sets_per_tile)
        .filter(f"size > {SMALL_SET_THRESHOLD} OR {required_overlap} = 1")
        .filter(_in_prefix_sql("least(small_rest, rest)", required_overlap))
        .groupBy("small", "large", "sizes")
        .agg(count("*").alias("meetings"))
        .filter(f"meetings >= {_ceil_quarter_sql(required_overlap)}")
        .drop("meetings")
    )

    prefix_pairs = _build_prefix_pairs(
        ranked.filter(f"size <= {SMALL_SET_THRESHOLD} AND rest >= {min_overlap} - 1")
    )
    matches = _join_on_shared_elements(
        prefix_pairs.filter(f"rest >= {same_size_overlap}"),
        prefix_pairs,
        min_similarity,
        sets_per_tile,
    )
    pair_candidates = matches.filter(
        f"{required_overlap} BETWEEN 2 AND least(small_rest, rest)"
    )
    return element_candidates.union(
        pair_candidates.select(element_candidates.columns).distinct()
    )


def _build_prefix_pairs(prefixes: DataFrame) -> DataFrame:
    """Hash each pair of elements in a small set's prefix into one composite element.

    The pair's `rest` is the second element's suffix length, plus one for the first element.
    """
    sorted_prefix = sort_array(
        collect_list(struct("rest", xxhash64("element").alias("hash"))), False
    )
    prefix_pairs = (
        prefixes.groupBy("name", "size")
        .agg(sorted_prefix.alias("own"))
        .selectExpr("*", "posexplode(own) AS (place, second)")
        .selectExpr("*", "explode(slice(own, 1, place)) AS first")
        .withColumn("element", xxhash64("first.hash", "second.hash"))
        .selectExpr("name", "size", "element", "second.rest + 1 AS rest")
    )
    frequencies = prefix_pairs.groupBy("element").agg(count("*").alias("frequency"))
    shared_pairs = lookup_join(
        prefix_pairs, frequencies.filter("frequency > 1"), ["element"]
    )
    return materialize(shared_pairs, "couples")


def _join_on_shared_elements(
    smaller: DataFrame, larger: DataFrame, min_similarity: Fraction, sets_per_tile: int
) -> DataFrame:
    """Return one row per element shared by a smaller and larger set that pass the length filter."""
    num_tiles = f"ceil(frequency / {sets_per_tile})"
    smaller = smaller.selectExpr(
        "element",
        f"pmod(xxhash64(name), {num_tiles}) AS tile",
        "name AS small",
        "size AS small_size",
        "rest AS small_rest",
    )
    larger = larger.selectExpr(
        "element",
        f"explode(sequence(0L, {num_tiles} - 1)) AS tile",
        "name AS large",
        "size",
        "rest",
    )
    return (
        lookup_join(smaller, larger, ["element", "tile"])
        .filter("small_size < size OR small_size = size AND small < large")
        .filter(f"small_size >= {_ceil_product_sql('size', min_similarity)}")
        .withColumn("sizes", F.expr("small_size + size"))
    )


def _min_overlap_sql(total_size: str, min_similarity: Fraction) -> str:
    """Return SQL for the overlap two sets with this combined size need for `min_similarity`."""
    return _ceil_product_sql(total_size, min_similarity / (1 + min_similarity))


def _in_prefix_sql(suffix_length: str, overlap: str) -> str:
    """Return SQL testing if an element can be in the first quarter of `overlap` shared elements."""
    return f"{suffix_length} > {overlap} - {_ceil_quarter_sql(overlap)}"


def _ceil_quarter_sql(expr: str) -> str:
    return _ceil_product_sql(expr, Fraction(1, 4))


def _ceil_product_sql(expr: str, factor: Fraction) -> str:
    """Return SQL for `ceil(expr * factor)`, using integer arithmetic to preserve threshold ties."""
    numerator, denominator = factor.as_integer_ratio()
    return f"((({expr}) * {numerator} + {denominator - 1}) div {denominator})"
