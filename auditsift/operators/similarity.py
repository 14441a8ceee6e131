"""Set similarity search with MinHash LSH: find one similar marked set for each set."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from auditsift.operators.frames import union_all
from auditsift.operators.joins import lookup_join
from auditsift.workspace import checkpoint, checkpoint_with_metrics

# Typical similarity of two unrelated sets drawn from the same small vocabulary.
_BACKGROUND_SIMILARITY = 0.2
_TIER_GROWTH = 16


def jaccard(left: str, right: str) -> Column:
    """Return the Jaccard similarity (intersection over union) of two arrays of distinct values."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def find_similar_marked_sets(
    sets: DataFrame, threshold: float, miss_rate: float = 0.001, first_tier: int = 512
) -> DataFrame:
    """Match each set to one other marked set with a Jaccard similarity of at least ``threshold``.

    Returns ``set_id``, ``match_id`` and the exact ``similarity``. ``sets`` must have a unique ``set_id``,
    non-empty ``items`` and a boolean ``marked``. MinHash LSH generates the candidate pairs, and misses
    a pair exactly at the threshold with probability ``miss_rate``.

    Marked sets are processed in tiers of increasing size, and a matched set is not searched again in
    later tiers. A large cluster of near-duplicates is therefore matched by its first few marked sets,
    which avoids an all-pairs comparison.
    """
    unmatched, metrics = checkpoint_with_metrics(sets, marked=count_if("marked"))
    num_marked = max(metrics["marked"], 1)
    bucket = pmod(xxhash64("set_id"), lit(num_marked))
    marked = unmatched.where("marked")

    matches, start, end = [], 0, first_tier
    while start < num_marked:
        bands = _minhash_bands(min(end, num_marked) - start, threshold, miss_rate)
        matches.append(
            checkpoint(
                _best_matches(
                    unmatched,
                    marked.where(bucket.between(start, end - 1)),
                    bands,
                    threshold,
                )
            )
        )
        unmatched = unmatched.join(matches[-1], "set_id", "left_anti")
        start, end = end, end * _TIER_GROWTH
    return union_all(matches)


def _minhash_bands(num_marked: int, threshold: float, miss_rate: float) -> Column:
    """Compute the MinHash bands of ``items``, sized for about one chance collision per band among ``num_marked`` sets.

    False positives then scale with the number of bands instead of quadratically with the input size.
    """
    band_size = max(3, math.ceil(math.log(num_marked, 1 / _BACKGROUND_SIMILARITY)))
    num_bands = math.ceil(
        math.log(miss_rate) / math.log(1 - min(threshold, 0.99) ** band_size)
    )
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 63, size=(num_bands, band_size), dtype=np.uint64
        )
        * 2
        + 1
    )

    def compute_bands(item_hashes: np.ndarray) -> np.ndarray:
        signature = np.multiply.outer(item_hashes.view(np.uint64), multipliers).min(
            axis=0
        )
        return signature.sum(axis=1).view(np.int64)

    def compute_bands_batch(hashed_sets: pd.Series) -> pd.Series:
        return hashed_sets.map(compute_bands)

    return pandas_udf(compute_bands_batch, "array<bigint>")(
        transform("items", lambda item: xxhash64(item))
    )


def _best_matches(
    sets: DataFrame, marked: DataFrame, bands: Column, threshold: float
) -> DataFrame:
    def explode_bands(df: DataFrame) -> DataFrame:
        return df.select(
            "set_id", size("items").alias("size"), explode(bands).alias("band")
        )

    sizes = col("size"), col("match_size")
    candidate_pairs = (
        explode_bands(sets)
        .join(explode_bands(marked).toDF("match_id", "match_size", "band"), "band")
        .where(
            (col("set_id") != col("match_id"))
            & (least(*sizes) / greatest(*sizes) >= threshold)
        )
        .select("set_id", "match_id")
        .distinct()
    )
    marked_items = marked.select(
        col("set_id").alias("match_id"), col("items").alias("match_items")
    )
    return (
        lookup_join(candidate_pairs, marked_items, ["match_id"], "inner")
        .join(sets.select("set_id", "items"), "set_id")
        .withColumn("similarity", jaccard("items", "match_items"))
        .groupBy("set_id")
        .agg(F.max(struct("similarity", "match_id")).alias("best"))
        .select("set_id", "best.match_id", "best.similarity")
        .where(col("similarity") >= threshold)
    )
