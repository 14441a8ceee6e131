import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from auditsift.llm.chosen_path import Forest
from auditsift.llm.confirmation import SimilarityVerifier, peel_cores, prune_candidates
from auditsift.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from auditsift.llm.shingles import (
    compute_minhashes,
    build_shingle_sets,
    find_similar_pairs,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_without_conflicting_columns,
    make_unique_text,
    table,
)


def plain_set(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_expected_pairs(texts):
    pairs = combinations(enumerate(map(plain_set, texts)), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def compute_expected_clusters(texts):
    labels = list(range(len(texts)))
    for i, j in compute_expected_pairs(texts):
        low, high = sorted((labels[i], labels[j]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return [
        (doc_id, len(plain_set(text)), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, text in enumerate(texts)
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def make_mixed_corpus():
    """Build near duplicates around the threshold, a transitive chain, a shared passage, exact copies and edge cases."""
    base_text = make_unique_text(150, "base")
    long_text = make_unique_text(30_000, "long")
    chain_words = make_unique_text(400, "drift").split()
    texts = [
        *[apply_random_edits(base_text, seed % 7, seed) for seed in range(220)],
        *[
            apply_random_edits(apply_random_edits(base_text, 9, "branch"), 1, seed)
            for seed in range(30)
        ],
        *[" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)],
        *[
            f"{make_unique_text(40, 'passage')} {make_unique_text(10 + seed % 30, seed)}"
            for seed in range(250)
        ],
        *[make_unique_text(60, "copy")] * 40,
        make_unique_text(60, "copy").upper(),
        long_text,
        apply_random_edits(long_text, 300, 1),
        *EDGE_CASE_TEXTS * 2,
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "forest, block_documents",
    [(Forest(), 768), (Forest(leaf_size=4, task_size=48), 24)],
    ids=["whole", "spread"],
)
def test_clusters_match_brute_force(spark, forest, block_documents):
    texts = make_mixed_corpus()
    docs = table(spark, [(i, text, "s") for i, text in enumerate(texts)])

    clusters_df = find_near_duplicate_groups(
        docs, forest=forest, block_documents=block_documents
    )

    assert_same_rows(clusters_df.drop("text_hash"), compute_expected_clusters(texts))


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    rows = []
    for pair in range(600):
        words = make_unique_text(44, pair).split()
        rows += [
            (2 * pair, " ".join(words), "s"),
            (2 * pair + 1, " ".join(words[: 34 - pair % 2]), "s"),
        ]

    dropped_df = (
        find_near_duplicate_groups(table(spark, rows))
        .filter("not kept")
        .select("doc_id")
    )

    assert_same_rows(dropped_df, [(2 * pair + 1,) for pair in range(0, 600, 2)])


def test_prunes_false_positives_in_large_cluster_before_block_comparison(
    spark, monkeypatch
):
    texts = [
        f"{make_unique_text(104, 'template')} {make_unique_text(20, seed)}"
        for seed in range(200)
    ]
    texts += [f"{text} again" for text in texts[:10]]
    original_deal_tiles = SimilarityVerifier._deal_tiles
    compared_nodes = []

    def spy_deal_tiles(verifier, members):
        compared_nodes.extend(row.node for row in members.select("node").collect())
        return original_deal_tiles(verifier, members)

    monkeypatch.setattr(SimilarityVerifier, "_deal_tiles", spy_deal_tiles)
    docs = table(spark, [(i, text, "s") for i, text in enumerate(texts)])

    assert_same_rows(
        find_near_duplicate_groups(docs, block_documents=16).drop("text_hash"),
        compute_expected_clusters(texts),
    )
    assert {*range(10), *range(200, 210)} <= set(compared_nodes) and len(
        compared_nodes
    ) < 50


def test_pruning_keeps_candidates_with_upper_bound_at_threshold(spark):
    members_df = table(
        spark,
        [
            (1, 1, 35, [*range(10, 15), 0]),
            (1, 2, 35, [*range(20, 25), 0]),
            (1, 3, 35, [*range(30, 36)]),
            (1, 4, 8, [40, 41, 42]),
            (2, 5, 30, []),
            (2, 6, 40, [*range(10, 20)]),
            (2, 7, 40, [*range(30, 41)]),
        ],
        "cluster long, text_hash long, n_shingles long, beyond_hubs array<long>",
    )

    assert_same_rows(
        prune_candidates(members_df, 75).select("text_hash"), [(1,), (2,), (5,), (6,)]
    )


@pytest.mark.parametrize("bridged", [False, True], ids=["apart", "bridged"])
def test_avoids_pairwise_comparison_between_large_similar_clusters(
    spark, monkeypatch, bridged
):
    shared_text = make_unique_text(164, "template")
    versions = [
        f"{shared_text} {make_unique_text(36, 'ending')}",
        f"{make_unique_text(36, 'opening')} {shared_text}",
    ]
    texts = [
        apply_random_edits(version, 1, seed)
        for version in versions
        for seed in range(200)
    ]
    texts += [
        f"{make_unique_text(36, 'opening')} {shared_text} {make_unique_text(36, 'ending')}"
    ] * bridged
    original_deal_tiles = SimilarityVerifier._deal_tiles
    tile_row_counts = []

    def spy_deal_tiles(verifier, members):
        tiles_df = original_deal_tiles(verifier, members)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(SimilarityVerifier, "_deal_tiles", spy_deal_tiles)
    docs = table(spark, [(i, text, "s") for i, text in enumerate(texts)])
    expected = compute_expected_clusters(texts)

    assert_same_rows(
        find_near_duplicate_groups(docs, block_documents=16).drop("text_hash"), expected
    )
    assert sum(is_kept for *_, is_kept in expected) == 2 - bridged
    assert sum(tile_row_counts) < 2 * len(texts)


def test_core_peeling_preserves_pairs_with_upper_bound_at_threshold(spark, tmp_path):
    # Two sets of 35 shingles must share at least 30 to meet the Jaccard threshold.
    core_rows = [(node, True, 35, 35) for node in range(40)]
    borderline_core = (40, True, 34, 35)
    non_core_rows = [(node, False, 29, 35) for node in range(100, 140)]
    borderline_non_core = (140, False, 30, 35)
    members_df = table(
        spark,
        [
            (*row, 1, 35, 0.1)
            for row in (
                *core_rows,
                borderline_core,
                *non_core_rows,
                borderline_non_core,
            )
        ],
        "node long, core boolean, in_pivot long, shareable long, cluster long, n_shingles long, load double",
    )

    compared_df, remaining_df = peel_cores(members_df, 75, str(tmp_path))

    assert_same_rows(
        compared_df.select("node"),
        [row[:1] for row in (*core_rows, borderline_non_core)],
    )
    assert_same_rows(
        remaining_df.select("node"),
        [row[:1] for row in (borderline_core, *non_core_rows, borderline_non_core)],
    )


def test_similar_pairs_within_block_match_brute_force():
    texts = [text for text in make_mixed_corpus() if plain_set(text)]

    left, right = find_similar_pairs(build_shingle_sets(pa.array(texts), 5), 75)

    assert list(zip(left, right)) == compute_expected_pairs(texts)


def test_minhash_collision_rate_and_independence_match_recall_assumptions():
    texts = [
        " ".join(make_unique_text(44, pair).split()[:length])
        for pair in range(3000)
        for length in (44, 34)
    ]
    signatures = compute_minhashes(build_shingle_sets(pa.array(texts), 5), 128, seed=0)

    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)

    assert match_counts.mean() == pytest.approx(128 * 0.75, abs=0.5)
    assert np.var(match_counts) == pytest.approx(128 * 0.75 * 0.25, rel=0.15)
    assert Forest(recall=0.9).trees < Forest().trees


def test_keeps_one_row_per_cluster(spark):
    text = make_unique_text(80, 1)
    other_text = make_unique_text(80, 2)
    expected_rows = [
        (-3, text, "a"),
        (7, other_text, None),
        (8, None, "a"),
        (9, "", "a"),
        (None, text, "a"),
        (None, text, "a"),
    ]
    duplicate_rows = [
        (4, apply_random_edits(text, 1, 0), "b"),
        (7, other_text, None),
        (7, other_text, None),
        (12, other_text, "b"),
        (12, other_text, "b"),
    ]

    assert_same_rows(
        collect_without_conflicting_columns(
            drop_near_duplicates(table(spark, duplicate_rows + expected_rows))
        ),
        expected_rows,
    )


def test_empty_table(spark):
    assert (
        collect_without_conflicting_columns(drop_near_duplicates(table(spark, [])))
        == []
    )
