"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import document, documents, edge_case_rows, plain, generate_text
from tests.rows import columns
from tramline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tramline.llm.lsh_forest import LSHForestConfig, find_candidate_nodes
from tramline.llm.queries import near_duplicate_classes
from tramline.llm.shingles import (
    jaccard_matrix,
    permutation_multipliers,
    hash_shingles,
    signature,
)


def brute_force_clusters(rows: list[dict]) -> Counter:
    words = [(row["text"] or "").lower().encode().split() for row in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w} for w in words
    ]
    degrees = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update([a, b])
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return Counter(
        (
            row["doc_id"],
            min({rows[m]["doc_id"] for m in members} - {None}, default=None),
            degrees[i],
            len(members),
        )
        for i, (row, members) in enumerate(zip(rows, clusters))
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def filled_form(number: int) -> str:
    words = generate_text(3, 100).split()
    words[10 + 10 * (number % 3)], words[70] = f"name{number}", f"date{number}"
    return " ".join([*words, f"serial{number}"])


def make_near_duplicate_rows() -> list[dict]:
    words = [f"w{i}" for i in range(400)]
    texts = [
        # A large cluster with pairs above and below the threshold, plus duplicates of one member.
        *(
            apply_random_edits(generate_text(1, 200), seed % 5, seed)
            for seed in range(150)
        ),
        *[generate_text(1, 200).upper()] * 60,
        # A transitive chain whose endpoints do not overlap, and texts that share only a long passage.
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{generate_text(2, 90)} {generate_text(seed, 20)}"
            for seed in range(100, 190)
        ),
        # Templated pages connected only through the blank template, and a near duplicate with one page's field values.
        *(filled_form(i) for i in range(60)),
        *[
            filled_form(0),
            filled_form(1),
            generate_text(3, 100),
            f"{filled_form(1)} and a few more words",
        ],
        # Templated pages that all match each other.
        *(f"{generate_text(4, 100)} page{i % 50}" for i in range(70)),
        # Boundary cases: exactly at the threshold, just below it, and shorter than one shingle.
        *[
            "a b c d e f g h",
            "a b c d e f g h i",
            "k l m n o p q",
            "k l m n o p q r",
            "so short",
            "So  short",
            "so",
        ],
    ]
    null_id_rows = [
        document(None, generate_text(9009)),
        *[document(None, generate_text(7))] * 2,
    ]
    return [*map(document, range(len(texts)), texts), *edge_case_rows(), *null_id_rows]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(forest=LSHForestConfig(crowd=8), block_items=20),
    ],
)
def test_clusters_and_degrees_match_brute_force(spark, similarity):
    rows = make_near_duplicate_rows()
    assert Counter(
        cluster_near_duplicates(documents(spark, rows), similarity).collect()
    ) == brute_force_clusters(rows)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr("tramline.llm.jaccard_join.jaccard_matrix", fail_if_called)
    docs = documents(
        spark,
        [
            document(doc_id, apply_random_edits(generate_text(1, 200), 2, doc_id))
            for doc_id in range(3000)
        ],
    )
    assert (
        cluster_near_duplicates(docs).drop("doc_id").collect()
        == [(0, 2999, 3000)] * 3000
    )


def test_prunes_candidates_sharing_boilerplate_before_comparison(spark, monkeypatch):
    def size_checked_jaccard_matrix(shingle_sets, left, right):
        assert len(shingle_sets) <= 4
        return jaccard_matrix(shingle_sets, left, right)

    monkeypatch.setattr(
        "tramline.llm.jaccard_join.jaccard_matrix", size_checked_jaccard_matrix
    )
    templated_texts = [generate_text(3, 100), *map(filled_form, range(900))]
    texts_with_footer = [
        " ".join(
            [*(f"w{page}-{n}" for n in range(26 + page % 3)), generate_text(5, 100)]
        )
        for page in range(900)
    ]
    docs = documents(
        spark, list(map(document, range(1801), templated_texts + texts_with_footer))
    )
    actual = (
        cluster_near_duplicates(docs, SimilarityConfig(block_items=4))
        .orderBy("doc_id")
        .drop("doc_id")
        .collect()
    )
    assert actual == [
        (0, 900, 901),
        *[(0, 1, 901)] * 900,
        *((doc_id, 0, 1) for doc_id in range(901, 1801)),
    ]


def test_sample_data_clusters_match_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert Counter(
        near_duplicate_classes(spark, sample_dir).collect()
    ) == brute_force_clusters(rows)


def test_keeps_one_row_per_cluster(spark):
    duplicates = [
        document(5, generate_text(1)),
        document(3, apply_random_edits(generate_text(1), 1, 1)),
        document(None, generate_text(1)),
    ]
    deduplicated = plain(
        drop_near_duplicates(
            documents(spark, [*duplicates, *duplicates, *edge_case_rows()])
        )
    )
    assert Counter(deduplicated) == Counter(
        {tuple(row.values()) for row in [duplicates[1], *edge_case_rows()]}
    )


def test_empty_input_returns_no_rows(spark):
    assert plain(drop_near_duplicates(documents(spark, []))) == []


def test_signature_collision_rate_matches_recall_formula():
    forest = LSHForestConfig()
    multipliers = permutation_multipliers(256)
    collisions = []
    for pair in range(300):
        words = [f"{pair}-{i}" for i in range(104)]
        a, b = (
            signature(hash_shingles(" ".join(part), 5), multipliers)
            for part in (words[:94], words[10:])
        )
        collisions.append(
            (np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")).reshape(
                forest.trees, forest.depth
            )
        )
    prefix_collision_rates = np.logical_and.accumulate(collisions, axis=2).mean(
        axis=(0, 1)
    )
    assert prefix_collision_rates == pytest.approx(0.8 ** np.arange(1, 9), abs=0.015)


def test_matches_on_shorter_prefixes_where_trie_is_sparse(spark):
    def pack_signature(*hashes: int) -> bytes:
        return np.array(hashes, "<u2").tobytes()

    forest = LSHForestConfig(
        trees=1, depth=4, target_recall=0.6, least_recall=0.5, crowd=3
    )
    sparse = [
        pack_signature(1, 1, 1, 1),
        pack_signature(1, 1, 2, 2),
        pack_signature(1, 9, 9, 9),
    ]
    dense = [
        pack_signature(2, 2, 1, 1),
        pack_signature(2, 2, 1, 2),
        pack_signature(2, 2, 3, 3),
        pack_signature(2, 2, 4, 4),
    ]
    items = columns(spark, item=list(range(7)), signature=sparse + dense)
    assert dict(find_candidate_nodes(items, forest, 0.8).collect()) == {
        0: [0],
        1: [0],
        3: [3],
        4: [3],
    }
    with pytest.raises(ValueError):
        forest.prefix_for(0.8, 0.9)
