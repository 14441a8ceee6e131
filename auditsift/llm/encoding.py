"""Token ids for batches of texts, from the ``tokenizers`` library with a memory of the words it has seen."""

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

from auditsift.llm.arrays import lengths_to_offsets, concat_ranges
from auditsift.llm.segments import (
    cut_segments,
    splits_like_clip,
    splits_like_gpt2,
    whole_segments,
)

_SEGMENTS_PER_CALL = 2048
# A single word whose normal form is itself, trimmed and with A-Z lowered.
_PLAIN_WORD = r"^[ \n]*[A-Za-zß-öø-ÿ]+$"


class Encoder:
    """Encodes each distinct segment once, and keeps up to ``memory_bytes`` of segments and their ids.

    A segment is about a word for the tokenizers that are known to start afresh there, and else a text.
    """

    def __init__(self, tokenizer_json: str, memory_bytes: int = 96 << 20) -> None:
        # A task has one core, on which the library's own threads only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        described = json.loads(tokenizer_json)
        lowers_words = splits_like_clip(described)
        self._cut = (
            cut_segments
            if lowers_words or splits_like_gpt2(described)
            else whole_segments
        )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_words = any(
            token["content"].isalpha() for token in described["added_tokens"]
        )
        self._has_plain_words = lowers_words and not added_words
        self._memory_bytes = memory_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, with none added, and the offsets that divide them."""
        distinct, codes, offsets = self._cut(texts)
        entries = self._entries(distinct)
        starts = self._starts[entries]
        lengths = self._starts[entries + 1] - self._starts[entries]
        # Copying this batch's part of the memory first keeps the many small reads in the processor's cache.
        ids = self._ids[concat_ranges(starts, lengths)]
        starts = lengths_to_offsets(lengths)[codes]
        lengths = lengths[codes]
        return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[offsets]

    def _forget(self) -> None:
        self._segments = pa.chunked_array([], pa.large_string())
        self._ids, self._starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, segments: pa.Array) -> np.ndarray:
        """The place of each distinct segment in the memory, after adding those that it lacks."""
        if (
            self._segments.nbytes + self._ids.nbytes + self._starts.nbytes
            > self._memory_bytes
        ):
            self._forget()
        asked = pc.index_in(self._segments, value_set=segments).fill_null(-1).to_numpy()
        entries = np.full(len(segments), -1)
        entries[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        if self._has_plain_words:
            plain = (entries < 0) & np.asarray(
                pc.match_substring_regex(segments, _PLAIN_WORD)
            )
            entries[plain] = self._learn(segments.filter(plain), self._encode_words)
        entries[entries < 0] = self._learn(
            segments.filter(entries < 0), self._encode_texts
        )
        return entries

    def _learn(
        self, segments: pa.Array, encode: Callable[[pa.Array], list[list[int]]]
    ) -> np.ndarray:
        """Add segments with their ids to the memory, and return their places."""
        lengths = [np.empty(0, np.int64)]
        ids = [self._ids]
        first = len(self._segments)
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            encoded = encode(segments[start : start + _SEGMENTS_PER_CALL])
            lengths.append(np.fromiter(map(len, encoded), np.int64))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        self._segments = pa.chunked_array([*self._segments.chunks, segments])
        self._starts = np.append(
            self._starts, len(self._ids) + np.cumsum(np.concatenate(lengths))
        )
        self._ids = np.concatenate(ids)
        return np.arange(first, len(self._segments))

    def _encode_texts(self, texts: pa.Array) -> list[list[int]]:
        return [
            each.ids
            for each in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]

    def _encode_words(self, words: pa.Array) -> list[list[int]]:
        """Straight to the library's model. Normalising and splitting take two thirds of its time otherwise."""
        line = " ".join(
            pc.ascii_lower(pc.ascii_ltrim_whitespace(words)).to_numpy(
                zero_copy_only=False
            )
        )
        spell = ByteLevel().normalize_str
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(word)]
            for word in spell(line).split(spell(" "))
        ]
