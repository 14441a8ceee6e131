"""Group near-duplicate documents using a chosen-path similarity join on word shingles.

A single pass computes a MinHash sketch of every text. Documents with identical shingle sets are then
deduplicated. The ``chosen_path`` trees group the rest into candidate clusters, and ``confirmation`` finds
the exact groups within each cluster. Documents are never matched on their sketches alone.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when, xxhash64
from xxhash import xxh3_128_digest

from auditsift.llm.batches import Batches, Columns, map_batches, split_batches
from auditsift.llm.chosen_path import Forest, find_candidate_links
from auditsift.llm.confirmation import SimilarityVerifier
from auditsift.llm.inputs import select_hashed_texts, load_corpus_table, null_to_empty
from auditsift.llm.shingles import compute_minhashes, build_shingle_sets
from auditsift.operators.graphs import connected_components
from auditsift.operators.joins import broadcast_if_small, lookup_join
from auditsift.workspace import save, temporary_folder

# Bytes of text per batch, sized so that its shingles stay in the CPU cache during the MinHash permutations.
_SKETCH_BYTES = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: Forest = Forest(),
    block_documents: int = 768,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per row of ``docs``.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is ``kept``.
    ``block_documents`` bounds per-task memory and doesn't affect the result.

    A ``text`` that is null or has no words has no shingles and never matches. A text with fewer than
    ``shingle_words`` words is a single shingle, and texts are never truncated. A row with a null id
    never matches and is kept, with a null component. Rows with duplicate ids each get an output row;
    different texts with the same minimum id are treated as connected.
    """
    texts_df = select_hashed_texts(docs)
    with temporary_folder(docs.sparkSession, "near-duplicates") as temp_dir:
        sketches_df = save(
            map_batches(
                texts_df,
                partial(_compute_minhash_sketches, shingle_words, forest),
                "doc_id long, text_hash long, n_shingles long, digest binary, roots array<long>, tokens binary",
            ),
            temp_dir,
        )
        is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        canonical_doc = F.min(
            struct("doc_id", "text_hash", "n_shingles", "roots", "tokens")
        ).alias("first")
        deduped_df = save(
            sketches_df.filter(is_matchable)
            .groupBy("digest")
            .agg(canonical_doc)
            .select("digest", "first.*"),
            temp_dir,
        )

        members_df = connected_components(
            find_candidate_links(deduped_df, forest, temp_dir)
        ).toDF("doc_id", "cluster")
        clusters_df = members_df.union(
            members_df.select("cluster", "cluster").distinct()
        )
        verifier = SimilarityVerifier(shingle_words, forest.percent, block_documents)
        leaders_df = verifier.leaders(
            deduped_df.join(clusters_df, "doc_id"), texts_df, temp_dir
        )

        components_df = deduped_df.join(
            leaders_df, deduped_df["doc_id"] == leaders_df["node"], "left"
        ).select("digest", coalesce("leader", "doc_id").alias("leader"))
        component_id = when(is_matchable, col("leader")).otherwise(col("doc_id"))
        return save(
            lookup_join(sketches_df, components_df, ["digest"]).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: Forest = Forest()
) -> DataFrame:
    """Keep one row per ``find_near_duplicate_groups`` group and every row with a null id, preserving all columns.

    If several kept rows share an id, one with the smallest text hash is retained.
    """
    survivor_hash = col("survivor")
    has_id = col("doc_id").isNotNull()
    duplicates_df = save(
        find_near_duplicate_groups(docs, shingle_words, forest)
        .filter(has_id)
        .groupBy("doc_id")
        .agg(
            count("*").alias("rows"),
            F.min(when(col("kept"), col("text_hash"))).alias("survivor"),
        )
        .filter((col("rows") > 1) | survivor_hash.isNull())
    )
    keyed_df = docs.select(
        "doc_id",
        xxhash64(null_to_empty()).alias("survivor"),
        struct("*").alias("document"),
    )
    unique_df = keyed_df.join(
        broadcast_if_small(duplicates_df.select("doc_id")), "doc_id", "left_anti"
    )
    survivors_df = keyed_df.join(
        broadcast_if_small(duplicates_df.filter(survivor_hash.isNotNull())),
        ["doc_id", "survivor"],
        "left_semi",
    )
    return unique_df.select("document.*").union(
        survivors_df.dropDuplicates(["doc_id"]).select("document.*")
    )


def _compute_minhash_sketches(
    shingle_words: int, forest: Forest, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, _SKETCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        minhashes = compute_minhashes(shingle_sets, forest.tokens, forest.seed)
        yield (
            batch["doc_id"],
            batch["text_hash"],
            list(map(len, shingle_sets)),
            list(map(xxh3_128_digest, shingle_sets)),
            pa.FixedSizeListArray.from_arrays(
                forest.roots(minhashes).ravel(), forest.trees
            ),
            [signature.tobytes() for signature in minhashes.astype(np.uint8)],
        )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents")
    ).drop("text_hash")
