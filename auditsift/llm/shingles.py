"""Word shingles as sets of 64-bit hashes, with MinHash signatures and exact Jaccard similarity."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from auditsift.llm.arrays import lengths_to_offsets, splitmix64

# Shingles in more sets than this are counted by matrix multiplication; rarer ones are counted pairwise.
_RARE_SHINGLE_THRESHOLD = 12
_MATRIX_CELLS = 4 << 20


class SimilarPairs(NamedTuple):
    """Index pairs of the sets that meet a similarity threshold, with ``left < right``."""

    left: np.ndarray
    right: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``width`` words yields one shingle, and a text without words yields none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(words.values).to_numpy() > 0
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()[is_word]]
    shingles = _hash_windows(word_hashes, width)

    def build_set(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return _hash_windows(word_hashes[start:end], max(end - start, 1))
        sorted_shingles = np.sort(shingles[start : end - width + 1])
        return sorted_shingles[
            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        ]

    return [
        build_set(*bounds)
        for bounds in pairwise(
            lengths_to_offsets(is_word)[words.offsets.to_numpy()].tolist()
        )
    ]


def compute_minhashes(sets: list[np.ndarray], num_perm: int, seed: int) -> np.ndarray:
    """Compute each set's MinHash signature from ``num_perm`` 32-bit permutations. Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((num_perm, len(sets)), np.uint32)
    permuted = np.empty_like(elements)
    for row, multiplier in zip(
        signatures,
        splitmix64(np.arange(num_perm) + seed * num_perm).astype(np.uint32) | 1,
    ):
        row[sizes > 0] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(signatures.T)


def find_similar_pairs(sets: list[np.ndarray], min_percent: int) -> SimilarPairs:
    """Find all pairs of non-empty sets with a Jaccard similarity of at least ``min_percent`` percent."""
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = _intersection_sizes(sets, sizes)
    # Prefilter: a pair can only match if its intersection covers at least this much of the left set.
    left, right = np.nonzero(
        np.triu(overlaps >= (min_percent * sizes // 100)[:, None], 1)
    )
    is_similar = (100 + min_percent) * overlaps[left, right].astype(
        np.int64
    ) >= min_percent * (sizes[left] + sizes[right])
    return SimilarPairs(left[is_similar], right[is_similar])


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return a square matrix of pairwise intersection sizes. Only entries above the diagonal are valid."""
    n_sets, elements = len(sets), np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_ids = np.repeat(np.arange(n_sets, dtype=np.int32), sizes)[order]
    doc_freqs = np.diff(
        np.flatnonzero(np.r_[True, elements[1:] != elements[:-1], True])
    )
    is_common = doc_freqs > _RARE_SHINGLE_THRESHOLD
    overlaps = np.zeros((n_sets, n_sets), np.int32)

    matches_next = np.append(elements[1:] == elements[:-1], False)
    rare_idx = np.flatnonzero(matches_next & np.repeat(~is_common, doc_freqs))
    distance = 1
    while len(rare_idx):
        np.add.at(
            overlaps.ravel(),
            set_ids[rare_idx].astype(np.int64) * n_sets + set_ids[rare_idx + distance],
            np.int32(1),
        )
        rare_idx = rare_idx[matches_next[rare_idx + distance]]
        distance = distance + 1

    set_ids = set_ids[np.repeat(is_common, doc_freqs)]
    doc_freqs = doc_freqs[is_common]
    offsets = lengths_to_offsets(doc_freqs)
    batch_size = max(_MATRIX_CELLS // n_sets, 1)
    for start in range(0, len(doc_freqs), batch_size):
        batch = doc_freqs[start : start + batch_size]
        membership = np.zeros((n_sets, len(batch)), np.float32)
        membership[
            set_ids[offsets[start] : offsets[start + len(batch)]],
            np.repeat(np.arange(len(batch)), batch),
        ] = 1
        overlaps += (membership @ membership.T).astype(np.int32)
    return overlaps


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset, multiplier in enumerate(splitmix64(np.arange(width)) | 1):
        combined += hashes[offset : offset + n_windows] * multiplier
    return combined ^ combined >> 32
