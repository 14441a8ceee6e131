"""Exact set membership as a column expression, using a Bloom filter cascade.

Based on Larisch et al., "CRLite". The first level stores the listed keys. The second stores the false
positives of the first, the third the listed keys that pass the second, and so on until no false positives
remain. The first level that rejects a key determines its membership. The result is exact only for the keys
that the cascade was built against. Building and probing use only built-in Spark expressions and need no join.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    call_function,
    col,
    count_if,
    explode,
    forall,
    from_json,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from auditsift.functions.columns import integer_divide
from auditsift.workspace import stage, temporary_folder

# Each level costs a Spark job, so later levels use a lower false positive rate than size alone would justify.
_LATER_LEVEL_HASHES = 6


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored in signed 64-bit ``words``. Each key is hashed with ``seed`` to set ``hashes`` bits."""

    words: list[int]
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, n_keys: int, n_hashes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter on ``key``, sized for ``n_keys`` at a false positive rate of ``2 ** -n_hashes``."""
        words = [0] * math.ceil(max(n_keys, 1) * n_hashes / math.log(2) / 64)
        position = col("place")
        positions_df = keys_df.select(
            explode(cls(words, n_hashes, seed)._places(col("key"))).alias("place")
        )
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (position % 64).cast("int")
        )
        for word_idx, word in (
            positions_df.groupBy(integer_divide(position, 64))
            .agg(bit_or(bit_mask))
            .collect()
        ):
            words[word_idx] = word
        return cls(words, n_hashes, seed)

    def might_contain(self, key: Column) -> Column:
        """Test ``key`` for membership, with possible false positives but no false negatives."""
        # Spark constant-folds this into a single array, whereas a list of literals would need one expression each.
        words = from_json(lit(json.dumps(self.words)), "array<long>")
        return forall(
            self._places(key),
            lambda pos: bit_get(words[integer_divide(pos, 64)], (pos % 64).cast("int"))
            == 1,
        )

    def _places(self, key: Column) -> Column:
        hash_indices = sequence(lit(1), lit(self.hashes))
        n_bits = lit(64 * len(self.words))
        return transform(
            hash_indices,
            lambda hash_idx: pmod(xxhash64(lit(self.seed), hash_idx, key), n_bits),
        )


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade whose levels alternate between listed keys and false positives."""

    levels: list[BloomFilter]

    @classmethod
    def build(
        cls,
        listed_df: DataFrame,
        universe_df: DataFrame,
        n_listed: int,
        n_universe: int,
    ) -> "Cascade":
        """Build a cascade that distinguishes the ``key`` values in ``listed_df`` from the rest of ``universe_df``.

        Duplicate keys are allowed, and the two distinct counts may be estimates: they only affect sizing. The
        first level has about as many false positives as there are listed keys, so the cascade grows with
        the list but only logarithmically with the universe, which is scanned once and not shuffled.
        """
        n_hashes = max(math.ceil(math.log2(max(n_universe, 1) / max(n_listed, 1))), 1)
        levels = [BloomFilter.of(listed_df, n_listed, n_hashes, seed=0)]
        candidates_df = (
            universe_df.filter(levels[0].might_contain(col("key")))
            .select("key", lit(False).alias("listed"))
            .union(listed_df.select("key", lit(True)))
            .groupBy("key")
            .agg(bool_or("listed").alias("listed"))
        )
        with temporary_folder(listed_df.sparkSession, "cascade") as staging_dir:
            while True:
                is_false_positive = col("listed") == (len(levels) % 2 == 0)
                candidates_df, counts = stage(
                    candidates_df, staging_dir, mistaken=count_if(is_false_positive)
                )
                if not counts["mistaken"]:
                    return cls(levels)
                levels.append(
                    BloomFilter.of(
                        candidates_df.filter(is_false_positive),
                        counts["mistaken"],
                        _LATER_LEVEL_HASHES,
                        len(levels),
                    )
                )
                candidates_df = candidates_df.filter(
                    levels[-1].might_contain(col("key"))
                )

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is listed. The result is exact only for keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
