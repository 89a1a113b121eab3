"""Approximate top-k set similarity search with exact Jaccard scores.

The index is a forest of MinHash prefix trees (Bawa, Condie and Ganesan, "LSH Forest", 2005), stored
as one sorted table of paths. A path consists of a set's hashes, size and ID, so every bucket splits
down to individual sets. Each query set (``seeker``) is paired with the candidates on either side of
its path. These share the longest prefix with it, so they come from the deepest bucket that has any
candidates, regardless of its size. Every item is also the root of a tree, so sets that share a rare
item are always compared. Small sets are compared as arrays; large sets stay as one row per item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cellwake.operators.ranking import top_per_key
from cellwake.operators.skew import lookup_join, salted_join
from cellwake.operators.sweep import running
from cellwake.sizing import limit_task_size
from cellwake.workspace import materialize

_TREES = 16
_MIN_DEPTH = 4
_EXTRA_NEIGHBOURS = 3
_MAX_ARRAY_ITEMS = 1000


def find_similar_sets(items: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` of the most similar candidates for each query set.

    ``items`` has the columns ``owner``, ``is_candidate`` (false for queries) and ``item``.
    Duplicates are ignored. Returns ``owner``, ``match``, ``match_no`` and ``similarity``, ranked by
    descending similarity and then ascending ``match``. Identical sets are searched only once.
    """
    items = materialize(items.select("owner", "is_candidate", "item").distinct())
    # Two independently seeded XORs of item hashes give an order-independent set fingerprint.
    fingerprint = struct(*(bit_xor(xxhash64("item", lit(seed))) for seed in (0, 1)))
    owners = items.groupBy("owner", "is_candidate").agg(
        fingerprint.cast("struct<a: bigint, b: bigint>").alias("content"),
        F.count("*").alias("size"),
    )
    owners = materialize(owners)
    sets = owners.groupBy("is_candidate", "content", "size").agg(
        F.min("owner").alias("owner")
    )
    sets = materialize(sets.withColumn("set", monotonically_increasing_id()))
    members = lookup_join(
        items, sets.select("owner", "set", "size"), ["owner"], "inner"
    )
    members = materialize(members.drop("owner"))

    window_radius = count + _EXTRA_NEIGHBOURS
    # Two hashes halve a bucket of 70% similar sets, so tree depth grows with the candidate count.
    depth = max(
        _MIN_DEPTH,
        2 * (sets.where("is_candidate").count() // window_radius).bit_length(),
    )
    spark = items.sparkSession
    # The hash array makes a tree path as wide as several regular rows.
    with limit_task_size(
        spark, members.count() + sets.count() * _TREES * depth // _MIN_DEPTH
    ):
        ranked = _rank_paths(materialize(_build_hash_paths(members, depth)))
    with limit_task_size(
        spark,
        ranked.count() + 2 * window_radius * ranked.where("NOT is_candidate").count(),
    ):
        pairs = materialize(_generate_candidate_pairs(ranked, window_radius))
    similarities = _compute_jaccard(pairs, members)

    owner_sets = lookup_join(
        owners, sets.drop("owner"), ["is_candidate", "content", "size"], "inner"
    )
    # Among candidates with identical sets, only the smallest owner IDs can reach the top k.
    matches = top_per_key(
        owner_sets.where("is_candidate"), ["set"], ["owner"], count, "_rank"
    )
    matches = matches.selectExpr("set AS candidate", "owner AS match")
    with limit_task_size(spark, similarities.count()):
        scored = salted_join(similarities, matches, ["candidate"])
        top_k = top_per_key(
            scored, ["seeker"], [desc("similarity"), "match"], count, "match_no"
        )
        top_k = materialize(
            top_k.selectExpr("seeker AS set", "match", "match_no", "similarity")
        )
    return lookup_join(owner_sets.select("owner", "set"), top_k, ["set"], "inner").drop(
        "set"
    )


def _build_hash_paths(members: DataFrame, depth: int) -> DataFrame:
    """Compute each set's ``root`` bucket and other ``hashes`` per tree, plus one root per item."""
    set_cols = ["set", "size", "is_candidate"]
    root, *suffix_hashes = (
        F.min(xxhash64("root", "tree", lit(level))) for level in range(depth)
    )
    item_paths = members.select(*set_cols, xxhash64("item").alias("root"))
    tree_paths = (
        item_paths.withColumn("tree", explode(sequence(lit(1), lit(_TREES))))
        .groupBy(*set_cols, "tree")
        .agg(root.alias("root"), array(*suffix_hashes).alias("hashes"))
    )
    return tree_paths.drop("tree").unionByName(item_paths, allowMissingColumns=True)


def _rank_paths(paths: DataFrame) -> DataFrame:
    """Add ``place``, the running count of candidate paths in sort order."""
    flagged = paths.withColumn("place", col("is_candidate").cast("int"))
    ranked = running(flagged, ["root", "hashes", "size", "set"], sums=["place"]).drop(
        "hashes"
    )
    return materialize(ranked)


def _generate_candidate_pairs(ranked: DataFrame, window_radius: int) -> DataFrame:
    """Pair each query with ``window_radius`` candidates on each side of its paths, deduplicated."""
    nearby_ranks = explode(
        sequence(col("place") - window_radius + 1, col("place") + window_radius)
    )
    queries = ranked.where("NOT is_candidate").withColumn("place", nearby_ranks)
    queries = queries.selectExpr(
        "root", "place", "set AS seeker", "size AS seeker_size"
    )
    candidates = ranked.where("is_candidate").selectExpr(
        "root", "place", "set AS candidate", "size AS candidate_size"
    )
    return (
        salted_join(queries, candidates, ["root", "place"])
        .drop("root", "place")
        .distinct()
    )


def _compute_jaccard(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute and materialize the exact Jaccard similarity of each pair that shares an item."""
    is_small = greatest("seeker_size", "candidate_size") <= _MAX_ARRAY_ITEMS
    array_row_count, join_row_count = pairs.agg(
        # Sixteen array elements take about as much space as one regular row.
        F.sum(when(is_small, expr("1 + seeker_size DIV 16"))),
        F.sum(when(~is_small, least("seeker_size", "candidate_size"))),
    ).first()
    with limit_task_size(
        pairs.sparkSession,
        max(array_row_count or 0, join_row_count or 0, members.count()),
    ):
        overlaps = _count_overlap_with_arrays(pairs.where(is_small), members)
        if join_row_count:
            overlaps = overlaps.unionByName(
                _count_overlap_with_join(pairs.where(~is_small), members)
            )
        similarity = "shared / (seeker_size + candidate_size - shared) AS similarity"
        similarities = materialize(
            overlaps.selectExpr("seeker", "candidate", similarity)
        )
    return similarities.where("similarity > 0")


def _count_overlap_with_arrays(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's ``shared`` items by intersecting arrays of item IDs."""
    small_sets = members.where(col("size") <= _MAX_ARRAY_ITEMS).select("set", "item")
    item_ids = (
        small_sets.select("item")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    encoded = lookup_join(small_sets, materialize(item_ids), ["item"], "inner")
    arrays = materialize(
        encoded.groupBy("set").agg(collect_list("number").alias("items"))
    )
    with_query_items = salted_join(pairs, arrays.toDF("seeker", "sought"), ["seeker"])
    pair_arrays = salted_join(
        with_query_items, arrays.toDF("candidate", "offered"), ["candidate"]
    )
    overlap = size(array_intersect("sought", "offered"))
    return pair_arrays.select(*pairs.columns, overlap.alias("shared"))


def _count_overlap_with_join(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's ``shared`` items by semi-joining the smaller set against the larger."""
    query = col("seeker")
    candidate = col("candidate")
    query_is_smaller = col("seeker_size") <= col("candidate_size")
    smaller = when(query_is_smaller, query).otherwise(candidate)
    larger = when(query_is_smaller, candidate).otherwise(query)
    set_items = members.select("set", "item")
    probe_items = salted_join(pairs.withColumn("set", smaller), set_items, ["set"])
    return (
        salted_join(
            probe_items.withColumn("set", larger),
            set_items,
            ["set", "item"],
            "left_semi",
        )
        .groupBy("seeker", "candidate", "seeker_size", "candidate_size")
        .agg(F.count("*").alias("shared"))
    )
