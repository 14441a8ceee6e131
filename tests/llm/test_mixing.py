from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from auditsift.llm.mixing import (
    MixSettings,
    mix_sources,
    rotating_weights,
    allocate_budget,
)
from auditsift.llm.slots import ShardSlotPlan, permute
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_without_conflicting_columns, split_words, table

SMALL_MIX_SETTINGS = MixSettings(block_tokens=16, shard_blocks=8)


def make_numbered_text(doc_id, length):
    """Generate text in which each word encodes its document ID and position."""
    return " \n".join(f"{doc_id}:{i}" for i in range(length))


@pytest.fixture(scope="module")
def rows():
    lengths_by_source = {
        "B": [5000, *range(1, 60)],
        "a": list(range(10, 80)),
        "é": [7, 9],
        None: list(range(30, 70)),
    }
    doc_specs = [
        (source, length)
        for source, lengths in lengths_by_source.items()
        for length in lengths
    ]
    doc_rows = [
        (i, make_numbered_text(i, length), source)
        for i, (source, length) in enumerate(doc_specs)
    ]
    return [*doc_rows, (900, None, "a"), (901, " ", "z")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(table(spark, rows), rotating_weights, SMALL_MIX_SETTINGS)


def test_redistributes_excess_budget_within_source_limits():
    assert allocate_budget([10, 100, 890], [3, 2, 1], 1, 3) == [30, 300, 670]
    assert allocate_budget([300, 0, 300], [1, 2, 3], 1, 3) == [150, 0, 450]
    assert allocate_budget([10, 990], [1, 0], 1, 3) == [30, 0]


def test_every_source_meets_its_target(mix):
    report = mix.report().collect()
    sampled_counts = Counter()
    for row in report:
        sampled_counts[row.source] += row.taken

    # Weights: B=1, a=2, z=3, é=1, null=2. Of the 11,881-word budget, z is capped at 0 and é at 48.
    targets = {
        "B": 11_833 / 5,
        "a": 11_833 * 2 / 5,
        "z": 0,
        "é": 48,
        None: 11_833 * 2 / 5,
    }
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert sampled_counts == {
        source: round(target) for source, target in targets.items()
    }
    assert all(row.taken <= 3 * row.size for row in report)


def test_mix_depends_on_seed_but_not_partitioning(spark, rows, mix):
    def mix_with_seed(seed):
        settings = MixSettings(block_tokens=16, shard_blocks=8, seed=seed)
        return set(
            mix_sources(
                table(spark, rows[::-1]).repartition(5), rotating_weights, settings
            )
            .report()
            .collect()
        )

    assert mix_with_seed(0) == set(mix.report().collect()) != mix_with_seed(1)


def test_blocks_documents_and_report_have_matching_word_counts(mix, rows):
    blocks = mix.blocks().collect()
    documents = collect_without_conflicting_columns(mix.documents())
    token_counts = Counter(token for block in blocks for token in block.tokens)
    sampled_df = mix.report().filter("taken > 0").select("doc_id", "taken")

    assert token_counts == Counter(
        word for _, text, _ in documents for word in split_words(text)
    )
    assert_same_rows(
        sampled_df,
        Counter(int(token.split(":")[0]) for token in token_counts.elements()).items(),
    )
    assert all(text in rows[doc_id][1] for doc_id, text, _ in documents)
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert (
        max(
            Counter(
                (block.source, block.epoch)
                for block in blocks
                if len(block.tokens) != 16
            ).values()
        )
        == 1
    )


def test_duplicate_rows_and_null_ids_are_counted_individually(spark):
    rows = [(1, "a b c", "x", 5)] * 2 + [
        (None, "d e", "x", 3),
        (1, "f", "x", 1),
        (2, make_numbered_text(2, 18), "y", 0),
    ]
    docs = table(spark, rows, "doc_id long, text string, source string, n_chars long")

    assert_same_rows(
        collect_without_conflicting_columns(mix_sources(docs, {"x": 1}).documents()),
        rows[:4] * 3,
    )
    truncated_df = mix_sources(docs, {"y": 1}, MixSettings(budget=0.1)).documents()
    assert collect_without_conflicting_columns(truncated_df) == [
        (2, "2:0 \n2:1 \n2:2 \n", "y", 15)
    ]
    assert truncated_df.dtypes == docs.dtypes


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = mix_sources(table(spark, rows), rotating_weights)

    assert_same_rows(
        mix.report().drop("source"), [(row[0], 0, 0, 0.0, 0) for row in rows]
    )
    assert collect_without_conflicting_columns(mix.documents()) == []


def test_raises_when_max_sources_is_exceeded(spark):
    docs = spark.range(5).select(
        col("id").alias("doc_id"), lit("a").alias("text"), col("id").alias("source")
    )

    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(docs, rotating_weights, MixSettings(max_sources=4))


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutations_are_one_to_one(size):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, 7, np.uint64))
    ) == list(range(size))


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    plan = ShardSlotPlan(
        [10**6] * 2, [150_000, 450_000], block_tokens=1, shard_blocks=1000, seed=0
    )

    offsets, counts = map(np.array, zip(*map(plan.draw_counts, range(plan.shards))))

    assert counts.sum(axis=0).tolist() == [150_000, 450_000] and set(
        counts.sum(axis=1)
    ) == {1000}
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(1000 * 0.25 * 0.75, rel=0.25)
