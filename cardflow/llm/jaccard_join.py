"""Exact Jaccard similarity self-join of documents on their word shingles.

Identical shingle sets are deduplicated. The distinct sets are partitioned into shards of bounded
size, co-locating similar sets, and each shard is an inverted index that answers T-occurrence
queries. A set queries its own shard, and probes another only if that shard contains one of its
rarest shingles, as any matching set must (prefix filtering). Frequent shingles therefore add no
work, and nothing is capped or sampled.

Each row is a separate document regardless of its id; duplicate rows match like any other copies. A
text without words matches nothing. The input is scanned more than once and should be materialized.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cardflow.llm.frames import row_key
from cardflow.llm.shard_search import ShardSearch
from cardflow.llm.shingles import Similarity, build_shingle_profiles
from cardflow.operators.graph import connected_components
from cardflow.operators.joins import lookup_join
from cardflow.workspace import materialize

SHARD_SHINGLES = 250_000
# Per-set cost to a shard on top of the set's shingles, as it may be compared with every other set.
_SET_OVERHEAD = 1_000


def components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`.

    `component_id` is the minimum non-null id in the row's connected component, so it is null only
    if every id in the component is null.
    """
    return _with_representatives(docs, similarity, shard_shingles).selectExpr(
        "key.id AS doc_id", "size AS n_shingles", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Keep one row per connected component, the one with the minimum id, with all its columns."""
    representatives = _with_representatives(docs, similarity, shard_shingles).filter(
        "key = leader"
    )
    key_counts = materialize(representatives.groupBy("key").count(), "leaders")
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    unique_rows = keyed_docs.join(key_counts.filter("count = 1"), "key", "left_semi")
    duplicate_keys = materialize(key_counts.filter("count > 1"), "leaders")
    deduped = lookup_join(
        keyed_docs, duplicate_keys, ["key"], "left_semi"
    ).dropDuplicates(["key"])
    return unique_rows.unionByName(deduped).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shard_shingles: int = SHARD_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes (identical sets), and the class members.

    Each pair appears once, with `class_a`, `class_b` and `jaccard`. The members have `doc_id` and
    `class_id`, which is null for a text without words.
    """
    profiles = build_shingle_profiles(docs, similarity)
    shards = _Shards(profiles, similarity, shard_shingles)
    schema = "label string, other string, overlap bigint"
    cross_shard_rows = shards.hosting(shards.sets, shards.all_visits(shards.sets))
    edges = shards.search(shards.at_home(), ShardSearch.links, schema)
    edges = edges.union(shards.search(cross_shard_rows, ShardSearch.links, schema))
    for join_key, side in (("label", "a"), ("other", "b")):
        select_exprs = [
            f"node AS {join_key}",
            f"digest AS class_{side}",
            f"size AS size_{side}",
        ]
        edges = lookup_join(edges, shards.sets.selectExpr(*select_exprs), [join_key])
    pairs = edges.selectExpr(
        "class_a", "class_b", "overlap / (size_a + size_b - overlap) AS jaccard"
    )
    return pairs, profiles.selectExpr("key.id AS doc_id", "digest AS class_id")


def _with_representatives(
    docs: DataFrame, similarity: Similarity, shard_shingles: int
) -> DataFrame:
    """Return each row's `key`, set `size` and its component's representative key (`leader`)."""
    profiles = build_shingle_profiles(docs, similarity)
    digest_components = _Shards(profiles, similarity, shard_shingles).components()
    rows = profiles.drop("shingles").join(digest_components, "digest", "left")
    rows = rows.withColumn("component", coalesce("component", "digest"))
    min_key = F.min(struct(isnull("key.id"), "key"))["key"].alias("leader")
    joined = lookup_join(
        rows, rows.groupBy("component").agg(min_key), ["component"], "left"
    )
    return joined.selectExpr("key", "size", "coalesce(leader, key) AS leader")


class _Shards:
    """The distinct candidate shingle sets, partitioned into shards.

    `sets` holds each set's `digest`, `size`, `shard`, the `shingles` it shares with other sets
    (rarest first), and a `node` id that sorts by the mean frequency of its shingles. Sets with the
    same `label` are known to be connected.
    """

    def __init__(
        self, profiles: DataFrame, similarity: Similarity, shard_shingles: int
    ) -> None:
        self._similarity = similarity
        self._shard_shingles = shard_shingles
        sets = _filter_shared_shingles(profiles, similarity).withColumn(
            "home", array_min("shingles")
        )
        shard_counts = sets.groupBy("home").agg(self._parts_needed().alias("parts"))
        shard_id = xxhash64("home", pmod(xxhash64("digest"), "parts"))
        sharded = lookup_join(sets, shard_counts, ["home"]).withColumn(
            "shard", shard_id
        )
        materialized = materialize(sharded.drop("home", "parts"), "shards")
        self.sets = materialized.withColumn("label", col("node"))

    def components(self) -> DataFrame:
        """Return the connected `component` of each `digest`.

        A near-duplicate cluster that spans many shards is merged through its representatives first.
        Its members then share a label, which prunes the cross-shard probes between them.
        """
        sets = _relabel_components(self.sets, self._merges(self.at_home()))
        sets = _relabel_components(
            sets, self._merges(self.hosting(sets, self._leader_visits(sets)))
        )
        merges = materialize(
            self._merges(self.hosting(sets, self.all_visits(sets))), "merges"
        )
        edges = merges.selectExpr(
            "explode(array(label, other)) AS label", "other"
        ).distinct()
        joined = lookup_join(
            sets, connected_components(edges, "label", "other"), ["label"], "left"
        )
        assignments = joined.selectExpr(
            "digest", "coalesce(component, label) AS component"
        )
        return materialize(assignments, "components")

    def at_home(self) -> DataFrame:
        """Build the local search input, in which every set queries its own shard."""
        return self.sets.selectExpr(
            "*", "0 AS replica", "true AS indexed", "true AS query"
        )

    def all_visits(self, sets: DataFrame) -> DataFrame:
        """Pair each `node` with every other `shard` that may hold a match with a greater label."""
        shard_index, probes = self._directory(sets)
        percent = self._similarity.percent
        # Positional filter: the shingles remaining from the first shared one bound the overlap.
        candidates = lookup_join(probes, shard_index, ["shingle"]).filter(
            f"shard <> host AND label < host_label AND "
            f"{100 + percent} * least(rest, host_rest) >= {percent} * (size + host_size)"
        )
        return candidates.selectExpr("node", "host AS shard")

    def hosting(self, sets: DataFrame, probes: DataFrame) -> DataFrame:
        """Build the cross-shard search input, replicating hot shards to limit queries per task."""
        queries = materialize(
            probes.distinct().join(sets.drop("shard"), "node"), "visitors"
        )
        replica_counts = queries.groupBy("shard").agg(
            self._parts_needed().alias("replicas")
        )
        replica_counts = materialize(replica_counts, "demand")
        query_rows = lookup_join(queries, replica_counts, ["shard"]).selectExpr(
            "*",
            "pmod(xxhash64(node), replicas) AS replica",
            "false AS indexed",
            "true AS query",
        )
        index_rows = (
            lookup_join(sets, replica_counts, ["shard"])
            .withColumn("replica", expr("explode(sequence(0, replicas - 1))"))
            .selectExpr("*", "true AS indexed", "false AS query")
        )
        return query_rows.unionByName(index_rows)

    def search(
        self, rows: DataFrame, search_fn: Callable[[ShardSearch], pa.Table], schema: str
    ) -> DataFrame:
        """Run `search_fn` with one task per shard replica."""
        similarity = self._similarity

        def search_shard(shard: pa.Table) -> pa.Table:
            return search_fn(ShardSearch(shard, similarity))

        inputs = rows.select(
            "shard", "replica", "label", "size", "shingles", "indexed", "query"
        )
        return inputs.groupBy("shard", "replica").applyInArrow(search_shard, schema)

    def _merges(self, rows: DataFrame) -> DataFrame:
        return self.search(rows, ShardSearch.merges, "label string, other string")

    def _leader_visits(self, sets: DataFrame) -> DataFrame:
        _, probes = self._directory(sets)
        representatives = probes.filter("node = label AND shard <> top.host")
        return representatives.selectExpr("node", "top.host AS shard")

    def _directory(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return an index from prefix shingles to shards, and the rows that must probe it.

        A set probes a shingle that spans several shards and also occurs under a greater label. A
        prefix is a set's rarest shingles, one more than the most that a matching set can lack.
        """
        min_overlap = f"({self._similarity.percent} * size + 99) div 100"
        prefixes = sets.selectExpr(
            "node",
            "label",
            "shard",
            "size",
            "size(shingles) AS shared",
            f"posexplode(slice(shingles, 1, int(size(shingles) - {min_overlap} + 1))) AS (at, shingle)",
        ).withColumn("rest", col("shared") - col("at"))
        shard_index = prefixes.groupBy("shingle", col("shard").alias("host")).agg(
            F.max("label").alias("host_label"),
            F.max("rest").alias("host_rest"),
            F.min("size").alias("host_size"),
        )
        shingle_stats = shard_index.groupBy("shingle").agg(
            count("*").alias("hosts"), F.max(struct("host_label", "host")).alias("top")
        )
        probes = lookup_join(prefixes, shingle_stats.filter("hosts > 1"), ["shingle"])
        return shard_index, probes.filter("label < top.host_label")

    def _parts_needed(self) -> Column:
        return ceil(F.sum(size("shingles") + _SET_OVERHEAD) / self._shard_shingles)


def _filter_shared_shingles(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Reduce each distinct set to its shared shingles, dropping sets with too few to match."""
    distinct = (
        profiles.filter("shingles IS NOT NULL").drop("key").dropDuplicates(["digest"])
    )
    sets = materialize(distinct.withColumn("id", monotonically_increasing_id()), "sets")
    postings = sets.select("id", explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle").count().filter("count > 1"), "counts"
    )
    shared = (
        postings.join(frequencies, "shingle")
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shingles"
            ),
            F.sum("count").alias("company"),
        )
    )
    enriched = shared.join(sets.drop("shingles"), "id")
    candidates = enriched.filter(
        100 * size("shingles") >= similarity.percent * col("size")
    )
    node = expr(
        "format_string('%016x%016x', bigint(1000 * (company / size)), id)"
    ).alias("node")
    return materialize(candidates.select(node, "digest", "size", "shingles"), "shared")


def _relabel_components(sets: DataFrame, merges: DataFrame) -> DataFrame:
    max_labels = merges.groupBy("label").agg(F.max("other").alias("other"))
    joined = lookup_join(sets, max_labels, ["label"], "left")
    relabelled = joined.withColumn("label", coalesce("other", "label")).drop("other")
    return materialize(relabelled, "shards")
