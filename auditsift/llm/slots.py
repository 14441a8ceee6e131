"""Assign source blocks to the slots of a data mixture. Any task can compute any shard independently."""

import math
from collections.abc import Sequence

import numpy as np

from auditsift.llm.arrays import concat_ranges, splitmix64

# Every source reaches its exact quota after this many shards, so sampling error never accumulates.
_SHARDS_PER_CYCLE = 32
_FEISTEL_ROUNDS = 6


class ShardSlotPlan:
    """Per-shard slot assignments for sampling ``quotas`` tokens from sources of ``sizes`` tokens."""

    def __init__(
        self,
        sizes: Sequence[int],
        quotas: Sequence[int],
        block_tokens: int,
        shard_blocks: int,
        seed: int,
    ) -> None:
        self._sizes = np.maximum(np.array(sizes, np.int64), 1)
        self._quotas = np.array(quotas, np.int64)
        self._block_tokens = block_tokens
        self._seed = seed
        self._blocks = -(-self._sizes // block_tokens)
        epochs, remainder = np.divmod(self._quotas, self._sizes)
        self._slots = epochs * self._blocks - (-remainder // block_tokens)
        self.shards = math.ceil(self._slots.sum() / shard_blocks)

    def shard_slots(self, shard: int) -> tuple[np.ndarray, ...]:
        """Return a shard's slots as columns: shard, slot index, source, epoch, block and token count."""
        offsets, counts = self.draw_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, index = np.divmod(concat_ranges(offsets, counts), self._blocks[source])
        size = self._sizes[source]
        block_size = self._block_tokens
        # A partial last block is not shuffled, so the number of tokens before any slot is known.
        block = index.copy()
        is_full = index < size // block_size
        keys = splitmix64(
            splitmix64(source + (self._seed << 32)) + epoch.astype(np.uint64)
        )
        block[is_full] = permute(
            index[is_full], size[is_full] // block_size, keys[is_full]
        )
        n_tokens = np.minimum(
            np.minimum(size, self._quotas[source] - epoch * size) - index * block_size,
            block_size,
        )
        slot = np.random.default_rng([self._seed, 1, shard]).permutation(len(source))
        return np.full(len(source), shard), slot, source, epoch, block, n_tokens

    def draw_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count across all earlier shards and in this shard.

        A shard's counts are a multinomial sample weighted by each source's remaining quota for the
        cycle. Slots drawn in excess of that quota are resampled.
        """
        cycle_start = shard - shard % _SHARDS_PER_CYCLE
        cycle_end = min(cycle_start + _SHARDS_PER_CYCLE, self.shards)
        allocated = self._slots * cycle_start // self.shards
        target = self._slots * cycle_end // self.shards
        rng = np.random.default_rng([self._seed, 0, cycle_start])
        for current in range(cycle_start, shard + 1):
            offsets = allocated
            total = allocated.sum() + (target - allocated).sum() // (
                cycle_end - current
            )
            while n_unfilled := total - allocated.sum():
                remaining = target - allocated
                allocated = allocated + np.minimum(
                    rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
                )
        return offsets, allocated - offsets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network with the bit width rounded up to an even number, reapplied until the value
    is in range (cycle walking).
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - 1
        left = values[pending] >> shift
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + round_idx) + right) & mask
            )
        values[pending] = left << shift | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
