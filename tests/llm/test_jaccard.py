import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from terralap.llm import linking
from terralap.llm.arrays import pack_rows
from terralap.llm.forest import LSHForest
from terralap.llm.jaccard import cluster_near_duplicates, drop_near_duplicates
from terralap.llm.linking import BOTH
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    connected_components,
    corpus,
    generate_text,
)


def brute_force(rows):
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]

    def is_near_duplicate(a, b):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        passes_size_filter = min_size and 5 * min_size >= 4 * max_size
        return passes_size_filter and 9 * len(shingles[a] & shingles[b]) >= 4 * (
            len(shingles[a]) + len(shingles[b])
        )

    return connected_components([doc_id for doc_id, _ in rows], is_near_duplicate)


def edited(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def test_matches_brute_force_on_dense_clusters_chains_duplicates_and_borderline_pairs(
    spark,
):
    words = [f"w{n}" for n in range(400)]
    texts = [edited(generate_text("hot", 200), n % 5, n) for n in range(150)]
    texts += [
        edited(generate_text(n // 2, 150), 3 * (n % 2) + n % 4 // 3, n)
        for n in range(120)
    ]
    texts += [" ".join(words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        generate_text("long", 60_000),
        edited(generate_text("long", 60_000), 900, 0),
    ]
    texts += ["Two Words", "two  words"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = cluster_near_duplicates(
        corpus(spark, rows), forest=LSHForest(block_rows=50), block_rows=40
    )
    assert row_multiset(result) == brute_force(rows)


def test_cost_scales_linearly_with_revision_chain_length(spark, monkeypatch):
    make_tiles, tile_row_counts = linking._tiles, []

    def tiles_spy(*args):
        tiles = make_tiles(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    for length in (2000, 8000):
        words = [f"w{i}" for i in range(2 * length + 100)]
        rows = [(n, " ".join(words[2 * n : 2 * n + 100])) for n in range(length)]
        # Jaccard similarity is 86/106 at five revisions apart and 84/108 (below the threshold) at six.
        expected = Counter(
            (n, 0, min(n, 5) + min(length - 1 - n, 5)) for n in range(length)
        )
        assert row_multiset(cluster_near_duplicates(corpus(spark, rows))) == expected
    assert tile_row_counts[1] < 5 * tile_row_counts[0] and tile_row_counts[1] < 8 * 8000


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(1, 200)
    docs = corpus(
        spark,
        [(7, text), (3, edited(text, 1, 0)), (None, text), (7, text), *EDGE_CASE_ROWS],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert row_multiset(deduplicated, "doc_id", "text") == Counter(
        {(3, edited(text, 1, 0)), *EDGE_CASE_ROWS}
    )


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    meet_blocks = linking.meet_blocks
    tile_row_counts = Counter()

    def meet_blocks_spy(*args):
        tiles = meet_blocks(*args)
        tile_row_counts[
            "forest" if "tree" in tiles.columns else "texts"
        ] += tiles.count()
        return tiles

    monkeypatch.setattr(linking, "meet_blocks", meet_blocks_spy)
    # Texts with three edits are near-duplicates of the original, but rarely of each other.
    original = generate_text("hot", 200)
    texts = [*(edited(original, 1 + n % 3, n) for n in range(600)), original]
    transitive_match = edited(texts[2], 4, "far")
    non_match = edited(original, 6, "apart")
    rows = list(
        enumerate([*texts, transitive_match, non_match, edited(non_match, 1, "twin")])
    )
    expected = brute_force(rows)
    assert (601, 0, 1) in expected and (603, 602, 1) in expected

    deduplicated = drop_near_duplicates(
        corpus(spark, rows), forest=LSHForest(block_rows=20), block_rows=10
    )
    assert row_multiset(deduplicated, "doc_id") == Counter(
        {(class_id,) for _, class_id, _ in expected}
    )
    assert tile_row_counts["texts"] < 2 * len(rows) and tile_row_counts[
        "forest"
    ] < LSHForest.trees * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(corpus(spark, [])).count() == 0


def test_signature_agreement_matches_binomial_recall_model():
    hashes = np.random.default_rng(0).integers(0, 2**63, (2000, 100), np.uint64)
    overlapping_sets = hashes[:, :90], hashes[:, 10:]
    a, b = (
        LSHForest().sign(subset.ravel(), np.arange(2001) * 90)[0]
        for subset in overlapping_sets
    )
    match_counts = (a == b).sum(axis=1)
    assert match_counts.mean() == pytest.approx(192 * 0.8, abs=0.6)
    assert match_counts.std() == pytest.approx((192 * 0.16) ** 0.5, rel=0.1)
    assert match_counts.min() >= LSHForest().least_agreement


def test_prefix_search_widens_only_for_leaves_with_matches():
    def find_candidate_pairs(*changed_positions):
        signatures = np.zeros((len(changed_positions), 192), np.uint8)
        signatures[np.arange(len(signatures)), changed_positions] = 1
        zeros = np.zeros(len(signatures), int)
        leaves = {
            "tile": zeros,
            "tree": zeros,
            "side": zeros + BOTH,
            "node": np.arange(len(signatures)),
        }
        candidates = LSHForest()._ascend(
            pa.record_batch({**leaves, "digits": pack_rows(signatures)})
        )
        return set(zip(candidates["a"].to_pylist(), candidates["b"].to_pylist()))

    assert find_candidate_pairs(100, 4) == set()
    assert find_candidate_pairs(100, 4, 5) == {(0, 1), (0, 2), (1, 2)}


def test_rejects_unachievable_recall_target():
    with pytest.raises(ValueError, match="too few"):
        LSHForest(threshold=0.1).sign(np.ones(1, np.uint64), np.array([0, 1]))
