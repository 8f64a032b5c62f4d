"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated into one item, so exact duplicates add no further work.
2. An LSH forest over the items' signatures groups candidates into nodes.
3. Nodes with the same pivot form a neighbourhood, so a text is shuffled once for all trees in which it
   collides with the same candidates.
4. Large neighbourhoods are pruned: items with too many unique shingles are dropped, and items that differ only
   in their unique shingles are replaced by one representative.
5. In neighbourhoods that remain large, items close to a common centre form a core, whose members are provably all
   linked and need no pairwise comparison. The remaining comparisons are split into tiles of bounded size.
6. Each tile verifies its candidates on their full shingle sets. Instead of pairs, it emits each item's link count
   and one edge that preserves connectivity; the clusters are the connected components of these edges.

Memory is bounded at every stage. Work is linear for any number of close duplicates, templated pages and texts that
only share a passage. Only items with unresolved links are compared with all remaining members of their group,
which exact link counts require.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from tramline.llm.cores import find_cores
from tramline.llm.corpus import row_key, semi_join_keys, anti_join_keys
from tramline.llm.lsh_forest import LSHForestConfig, find_candidate_nodes
from tramline.llm.shingles import (
    jaccard_matrix,
    permutation_multipliers,
    hash_shingles,
    signature,
)
from tramline.llm.tasks import ValueFunction, map_column
from tramline.llm.twins import find_representatives, thinned, add_duplicate_links
from tramline.operators.components import find_component_roots, with_components
from tramline.session import register_pickle_by_value, repartition_evenly
from tramline.sources.parquet import create_empty_df
from tramline.sources.scratch import materialize, materialize_with_count

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SimilarityConfig:
    shingle_words: int = 5
    threshold: float = 0.8
    forest: LSHForestConfig = LSHForestConfig()
    # Approximate item and shingle limits per block (one side of a tile); whichever is reached first applies.
    block_items: int = 800
    block_shingles: int = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` per input row.

    Two rows are linked if the similarity of their full texts is at least ``threshold``, ignoring case and
    whitespace. A cluster is a connected component of linked rows, and its ``class_id`` is its lowest ``doc_id``.
    Texts that are null, empty or contain no words have no links. Identical rows count as ordinary duplicates.
    Rows with a null id are included, and a cluster of only such rows has a null id. Empty input gives empty output.
    """
    return _assign_clusters(docs, config).selectExpr(
        "key.doc_id", "first.doc_id AS class_id", "n_links", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the lowest id per :func:`cluster_near_duplicates` cluster, with all columns unchanged."""
    key_counts = (
        _assign_clusters(docs, config)
        .where("class_size > 1")
        .groupBy("key", "first")
        .count()
    )
    duplicates, count = materialize_with_count(
        key_counts.where("key != first OR count > 1"), "duplicates"
    )
    deduplicated = anti_join_keys(
        docs, row_key("text"), duplicates.select("key"), count
    )
    repeated_keys = duplicates.where("key = first").select("key")
    if repeated_keys.isEmpty():
        return deduplicated
    return deduplicated.union(
        semi_join_keys(docs, row_key("text"), repeated_keys, count).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key("text").alias("key"), "text")
    sketched = map_column(
        texts,
        "text",
        "digest binary, size int, signature binary",
        lambda: _make_sketch_function(config),
    )
    sketches = materialize(sketched, "sketches")
    distinct_sets = (
        sketches.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            first("signature").alias("signature"),
        )
    )
    items = materialize(
        distinct_sets.withColumn("item", monotonically_increasing_id()), "shingle-sets"
    )

    clusters = _build_clusters(items, _find_similarity_links(items, texts, config))
    return sketches.join(clusters, "digest", "left").selectExpr(
        "key",
        "nvl(first, key) AS first",
        "nvl(n_links, 0) AS n_links",
        "nvl(class_size, 1) AS class_size",
    )


def _build_clusters(items: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``first``, ``n_links`` and ``class_size`` for items that have a duplicate or a link."""
    linked_items = items.join(
        links.groupBy("item").agg(F.sum("links").alias("links")), "item"
    )
    edges = links.where("item != root").selectExpr("item AS a", "root AS b")
    members = with_components(
        linked_items.select("item", "digest", "key", "copies", "links"), "item", edges
    )
    members = materialize(members, "class-members")
    clusters = members.groupBy("component").agg(
        F.min("key").alias("first"), F.sum("copies").alias("class_size")
    )
    near_duplicates = members.join(
        materialize(clusters, "classes"), "component"
    ).select("digest", "first", "links", "class_size")
    item_clusters = items.join(near_duplicates, "digest", "left").selectExpr(
        "digest",
        "nvl(first, key) AS first",
        "nvl(links, 0) + copies - 1 AS n_links",
        "nvl(class_size, copies) AS class_size",
    )
    return materialize(item_clusters.where("class_size > 1"), "classes")


def _make_sketch_function(config: SimilarityConfig) -> ValueFunction:
    multipliers = permutation_multipliers(config.forest.trees * config.forest.depth)

    def sketch(text: str | None) -> tuple:
        shingles = hash_shingles(text, config.shingle_words)
        return (
            xxh3_128_digest(shingles.tobytes()),
            shingles.size,
            signature(shingles, multipliers),
        )

    return sketch


def _find_similarity_links(
    items: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return rows of ``item``, ``links`` (a partial count of linked documents) and the ``root`` they connect it to."""
    matched = find_candidate_nodes(items, config.forest, config.threshold)
    matched, count = materialize_with_count(
        matched.join(items.drop("digest", "signature"), "item"), "candidates"
    )
    matched_texts = semi_join_keys(
        texts, col("key"), matched.select("key"), count
    ).dropDuplicates(["key"])
    candidates = materialize(
        matched_texts.join(matched, "key").select("item", "pivots", "text"),
        "candidates",
    )

    members = _explode_neighbourhoods(matched, config)
    skewed_members = _crowded(members, config)
    if skewed_members is None:
        return _compare_candidates(matched, candidates, None, config)

    skewed_items = materialize(
        skewed_members.select("item", "copies").distinct(), "crowds"
    )
    affected_pivots = materialize(
        members.join(skewed_items, "item", "left_semi").select("pivot").distinct(),
        "neighbourhoods",
    )
    neighbours_and_count = materialize_with_count(
        members.join(affected_pivots, "pivot", "left_semi").select("item").distinct(),
        "crowds",
    )
    neighbour_texts = semi_join_keys(
        candidates.select("item", "text"), col("item"), *neighbours_and_count
    )
    representatives = find_representatives(
        skewed_items, neighbour_texts, config.shingle_words, config.threshold
    )

    matched = materialize(thinned(matched, representatives), "candidates")
    skewed_members = _crowded(_explode_neighbourhoods(matched, config), config)
    return add_duplicate_links(
        _compare_candidates(matched, candidates, skewed_members, config),
        representatives,
    )


def _explode_neighbourhoods(matched: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per item and neighbourhood ``pivot``, with the ``load`` the item adds to a tile."""
    return matched.select(
        "item",
        "copies",
        greatest("size", lit(config.block_shingles // config.block_items)).alias(
            "load"
        ),
        explode(expr("array_distinct(filter(pivots, p -> p >= 0))")).alias("pivot"),
    )


def _crowded(members: DataFrame, config: SimilarityConfig) -> DataFrame | None:
    """Return the members of neighbourhoods too large for one tile, or ``None`` if there are none."""
    loads = members.groupBy("pivot").agg(F.sum("load").alias("load"))
    skewed_pivots, count = materialize_with_count(
        loads.where(col("load") > config.block_shingles), "neighbourhoods"
    )
    return members.join(skewed_pivots, "pivot", "left_semi") if count else None


def _compare_candidates(
    matched: DataFrame,
    candidates: DataFrame,
    skewed_members: DataFrame | None,
    config: SimilarityConfig,
) -> DataFrame:
    """Compute :func:`_find_similarity_links` rows for the ``matched`` items, inferred in cores or verified in tiles."""
    members = _explode_neighbourhoods(matched, config)
    cores = create_empty_df(matched.sparkSession, {"item": "bigint", "core": "bigint"})
    if skewed_members is not None:
        cores = find_cores(
            skewed_members,
            candidates.select("item", "text"),
            config.shingle_words,
            config.threshold,
        )

    tiles = _group_into_tiles(
        candidates, members.join(cores, "item", "left"), config.block_shingles
    )
    verified_links = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, config),
        "item bigint, links bigint, root bigint",
    )
    core_members = cores.join(matched, "item")
    totals = core_members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("item").alias("root")
    )
    core_links = core_members.join(totals, "core").selectExpr(
        "item", "total - copies", "root"
    )
    return materialize(verified_links.union(core_links), "links")


def _group_into_tiles(
    candidates: DataFrame, members: DataFrame, block_load: int
) -> GroupedData:
    """Group candidates by pivot and by block pair within the pivot's neighbourhood.

    A neighbourhood's largest core (``main``) gets its own blocks, which are numbered after the remaining
    (``loose``) blocks and paired only with those.
    """
    core_load = when(isnotnull("core"), struct("load", "core"))
    layouts = (
        members.groupBy("pivot", "core")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(F.max(core_load).alias("main"), F.sum("load").alias("load"))
        .selectExpr(
            "pivot",
            "main.core AS main",
            f"ceil(nvl(main.load, 0) / {block_load}) AS tight",
            f"ceil((load - nvl(main.load, 0)) / {block_load}) AS loose",
        )
    )
    block_assignments = (
        members.join(
            materialize(layouts.where("tight > 0 OR loose > 1"), "layouts"),
            "pivot",
            "left",
        )
        .fillna({"tight": 0, "loose": 1})
        .where("loose > 0")
        .withColumn(
            "block",
            expr(
                "if(core = main, loose + pmod(hash(item), tight), pmod(hash(item), loose))"
            ),
        )
        .withColumn("partners", expr("if(core = main, loose, loose + tight)"))
        .groupBy("item", "copies", "core")
        .agg(collect_list(struct("pivot", "block", "partners")).alias("places"))
    )
    tiled = (
        candidates.join(block_assignments, "item")
        .select(
            *candidates.columns,
            "copies",
            expr("nvl(core, -1 - item) AS core"),
            inline("places"),
        )
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("partners", "other")
    )
    return repartition_evenly(tiled, "pivot", "low", "high").groupBy(
        "pivot", "low", "high"
    )


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    items, copies, core, block = (
        tile[name].to_numpy() for name in ("item", "copies", "core", "block")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    # A pair may occur in several neighbourhoods. Count it only in the one for the first tree where it collides.
    pivots = tile["pivots"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    collisions = pivots[left, None] == pivots[right]
    pair_mask = collisions.any(axis=2) & (
        np.take_along_axis(pivots[left], collisions.argmax(axis=2), axis=1) == pivot
    )
    pair_mask &= core[left, None] != core[right]
    if low == high:
        pair_mask = np.triu(pair_mask, 1)

    shingle_sets = [
        hash_shingles(text.as_py(), config.shingle_words) for text in tile["text"]
    ]
    a, b = np.nonzero(
        pair_mask & (jaccard_matrix(shingle_sets, left, right) >= config.threshold)
    )
    a, b = left[a], right[b]
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, a, copies[b])
    np.add.at(link_counts, b, copies[a])
    return pa.table(
        {
            "item": items,
            "links": link_counts,
            "root": items[find_component_roots(len(tile), a, b)],
        }
    ).filter(link_counts > 0)
