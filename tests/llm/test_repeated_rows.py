"""Data skew tests: duplicates of a row that dominates the corpus must not end up in a single task."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from auditsift.llm.inputs import tokenizer_path
from auditsift.llm.mixing import mix_sources
from auditsift.llm.token_counts import count_tokens
from auditsift.llm.token_files import export_tokens
from tests.builders import settings
from tests.compare import assert_same_rows

REPEATS, OTHERS = 50_000, 1000


@pytest.fixture
def docs(spark):
    is_duplicate = col("id") >= OTHERS
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "6",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield spark.range(REPEATS + OTHERS, numPartitions=6).select(
            when(is_duplicate, -1).otherwise(col("id")).alias("doc_id"),
            when(is_duplicate, "the same three").otherwise("another one").alias("text"),
            lit("web").alias("source"),
        )


def test_mix_keeps_all_duplicates_without_partition_skew(docs):
    mix = mix_sources(docs, {"web": 1})

    partition_counts = (
        mix.documents().groupBy(spark_partition_id(), "text").count().collect()
    )
    duplicate_counts = [
        count for _, text, count in partition_counts if text == "the same three"
    ]

    assert sum(duplicate_counts) == REPEATS and max(duplicate_counts) < REPEATS / 2
    assert_same_rows(
        mix.report().groupBy("size", "taken").count(), [(3, 3, REPEATS), (2, 2, OTHERS)]
    )


def test_export_tokens_splits_duplicates_across_part_files(docs, tmp_path):
    exported = export_tokens(docs, str(tmp_path)).orderBy("start").toArrow().to_pydict()

    assert exported["doc_id"] == [-1] * REPEATS + list(range(OTHERS))
    assert exported["start"] == np.cumsum([0, *exported["n_tokens"][:-1]]).tolist()
    assert (
        max(len(np.fromfile(path, "<u8")) for path in tmp_path.glob("*.idx"))
        < REPEATS / 2
    )


def test_count_tokens_preserves_duplicate_rows(docs):
    counts = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))

    assert_same_rows(counts.groupBy("n_tokens").count(), [(3, REPEATS), (2, OTHERS)])
