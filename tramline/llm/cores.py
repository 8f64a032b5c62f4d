"""Find cliques in large groups of near-duplicates without pairwise comparisons.

Let C be any set of shingles. If a text is missing m of them and has e extra, then the intersection of two texts
has at least |C| - m - m' shingles and their union at most |C| + e + e'. All texts with
m + t e <= (1 - t) |C| / 2 therefore have pairwise Jaccard similarity of at least t. They form the *core* of C,
and testing membership takes a single comparison with C.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from tramline.llm.shingles import hash_shingles
from tramline.llm.tasks import slice_batches
from tramline.session import register_pickle_by_value, repartition_evenly
from tramline.sources.scratch import materialize

register_pickle_by_value(__name__)

# Number of members sampled to compute a group's centre. A poor centre shrinks the core but never affects correctness.
_CENTRE_SAMPLE_SIZE = 15


def find_cores(
    neighbourhoods: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``item`` and ``core`` for each item in a core. An item belongs to at most one core.

    ``neighbourhoods`` maps each ``item`` to the ``pivot`` of every large neighbourhood containing it, and ``texts``
    maps it to its ``text``. Overlapping neighbourhoods share one centre: the shingles found in a majority of the
    sampled members.
    """
    with_min_pivot = neighbourhoods.withColumn(
        "core", F.min("pivot").over(Window.partitionBy("item"))
    )
    core_by_pivot = materialize(
        with_min_pivot.groupBy("pivot").agg(F.min("core").alias("core")), "crowds"
    )
    members = materialize(
        neighbourhoods.join(core_by_pivot, "pivot")
        .groupBy("item")
        .agg(F.min("core").alias("core")),
        "crowds",
    )

    sample_rank = row_number().over(
        Window.partitionBy("core").orderBy(xxhash64("item"))
    )
    sample = (
        members.withColumn("turn", sample_rank)
        .where(col("turn") <= _CENTRE_SAMPLE_SIZE)
        .join(texts, "item")
    )
    centres = sample.groupBy("core").applyInArrow(
        lambda group: _compute_majority_centre(group, shingle_words),
        "core bigint, centre binary",
    )
    candidates = repartition_evenly(
        texts.join(members.join(materialize(centres, "centres"), "core"), "item"),
        "item",
    )
    cores = candidates.mapInArrow(
        lambda batches: _filter_core_members(batches, shingle_words, threshold),
        "item bigint, core bigint",
    )
    return materialize(cores, "cores")


def _compute_majority_centre(sample: pa.Table, shingle_words: int) -> pa.Table:
    shingle_sets = [
        hash_shingles(text, shingle_words) for text in sample["text"].to_pylist()
    ]
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return pa.table(
        {
            "core": sample["core"][:1],
            "centre": [shingles[2 * counts > len(shingle_sets)].tobytes()],
        }
    )


def _filter_core_members(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    def is_core_member(text: str, packed_centre: bytes) -> bool:
        shingles = hash_shingles(text, shingle_words)
        centre = np.frombuffer(packed_centre, np.uint64)
        overlap = np.intersect1d(shingles, centre, assume_unique=True).size
        return (
            centre.size - overlap + threshold * (shingles.size - overlap)
            <= (1 - threshold) * centre.size / 2
        )

    for batch in slice_batches(batches):
        mask = list(
            map(is_core_member, batch["text"].to_pylist(), batch["centre"].to_pylist())
        )
        yield batch.select(["item", "core"]).filter(mask)
