"""Prune near-duplicate candidates before pairwise comparison without losing any similarity links.

Pages generated from one template differ in a number, a name or a paragraph. The shingles of that part are *unique*
to the page: no other text contains them, so they add to its set size but never to an intersection. Therefore:

- a set whose fraction of unique shingles exceeds 1 - t has Jaccard similarity below t with every other set, and
- *equivalent* sets, which have the same size and differ only in their unique shingles, are equally similar to
  every other set.

The first kind needs no comparison, and each group of equivalent sets needs only one representative.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, expr, shiftright, when

from tramline.llm.shingles import hash_shingles
from tramline.llm.tasks import map_column, slice_batches
from tramline.session import register_pickle_by_value
from tramline.sources.scratch import materialize

register_pickle_by_value(__name__)

_MULTIPLE_ITEMS = -1
# Equivalent items match on set size, shared shingle count and two checksums of the shared shingles.
_SIGNATURE_COLUMNS = ["size", "shared", "parity", "checksum"]


def find_representatives(
    items: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Map each ``item`` to its representative (``stand_in``): itself, an equivalent item, or null if it cannot match.

    ``items`` has each item's ``copies``. ``texts`` has the ``text`` of these items and of all their candidates.
    ``total`` counts the copies in the item's equivalence group. ``twin_links`` counts the copies of the other group
    members if their similarity to the item meets the threshold.
    """

    def summarise_shingles(text: str) -> tuple:
        shingles = hash_shingles(text, shingle_words).view(np.int64)
        return shingles.size, np.bitwise_xor.reduce(shingles), (shingles >> 32).sum()

    shingle_items = texts.mapInArrow(
        lambda batches: _map_shingles_to_items(batches, shingle_words),
        "shingle bigint, item bigint",
    )
    unique_shingle_stats = (
        shingle_items.groupBy("shingle")
        .agg(expr(f"if(count(*) = 1, min(item), {_MULTIPLE_ITEMS}) AS item"))
        .where(col("item") != _MULTIPLE_ITEMS)
        .groupBy("item")
        .agg(
            count("*").alias("own_size"),
            bit_xor("shingle").alias("own_parity"),
            F.sum(shiftright("shingle", 32)).alias("own_checksum"),
        )
    )
    shingle_stats = map_column(
        texts,
        "text",
        "size bigint, parity bigint, checksum bigint",
        lambda: summarise_shingles,
    )
    profiles = (
        items.join(shingle_stats, "item")
        .join(unique_shingle_stats, "item", "left")
        .selectExpr(
            "item",
            "copies",
            "size",
            "size - nvl(own_size, 0) AS shared",
            "parity ^ nvl(own_parity, 0) AS parity",
            "checksum - nvl(own_checksum, 0) AS checksum",
        )
    )
    profiles = materialize(profiles, "profiles")

    size, shared = col("size"), col("shared")
    groups = profiles.where(shared / size >= threshold).groupBy(*_SIGNATURE_COLUMNS)
    groups = materialize(
        groups.agg(F.min("item").alias("stand_in"), F.sum("copies").alias("total")),
        "twins",
    )
    group_links = when(
        shared / (2 * size - shared) >= threshold, col("total") - col("copies")
    ).otherwise(0)
    representatives = profiles.join(groups, _SIGNATURE_COLUMNS, "left").select(
        "item", "stand_in", "total", group_links.alias("twin_links")
    )
    return materialize(representatives, "stand-ins")


def thinned(items: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the items that still need comparison, with each representative's ``copies`` set to its group total."""
    keep_flags = representatives.select(
        "item", "total", expr("item <=> stand_in AS stays")
    )
    return (
        items.join(keep_flags, "item", "left")
        .where("stays IS NOT FALSE")
        .withColumn("copies", coalesce("total", "copies"))
        .select(*items.columns)
    )


def add_duplicate_links(links: DataFrame, representatives: DataFrame) -> DataFrame:
    """Extend the links found after pruning with those implied for and among equivalent items.

    Both ``links`` and the result have the columns ``item``, ``links`` and ``root``.
    """
    external_links = links.groupBy(col("item").alias("stand_in")).agg(
        F.sum("links").alias("outward")
    )
    implied_links = (
        representatives.where("stand_in IS NOT NULL")
        .join(materialize(external_links, "outward-links"), "stand_in", "left")
        .selectExpr(
            "item",
            "twin_links + if(item = stand_in, 0, nvl(outward, 0)) AS links",
            "stand_in AS root",
        )
    )
    return materialize(links.union(implied_links.where("links > 0")), "links")


def _map_shingles_to_items(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit each shingle once per batch slice, with the item containing it or ``_MULTIPLE_ITEMS`` if several do."""
    for batch in slice_batches(batches):
        shingle_sets = [
            hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        items = (
            batch["item"]
            .to_numpy()
            .repeat([shingles.size for shingles in shingle_sets])
        )
        shingles, first_indices, counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        item_ids = np.where(counts > 1, _MULTIPLE_ITEMS, items[first_indices])
        yield pa.record_batch({"shingle": shingles.view(np.int64), "item": item_ids})
