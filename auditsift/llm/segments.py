"""Split texts at boundaries where the tokenizer resets regardless of the preceding text.

Words repeat, so a batch has far fewer distinct segments than total segments. Processing each
distinct segment once is several times cheaper and produces the same tokens.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from auditsift.llm.batches import text_bytes

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_PERIOD_OR_COMMA = np.isin(np.arange(256), list(b".,"))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MAY_BE_UNICODE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class Segments(NamedTuple):
    """Dictionary-encoded text segments.

    Text ``i`` consists of ``distinct[code]`` for each code in ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def cut_segments(texts: pa.Array) -> Segments:
    """Split before ASCII whitespace that follows non-whitespace, and between an ASCII letter and ``.`` or ``,``.

    An empty text has no segments.
    """
    data, text_offsets = text_bytes(texts)
    candidates = np.flatnonzero(
        (data <= 0x20) | (data == ord(".")) | (data == ord(","))
    )
    byte, prev_byte, prev2_byte = (
        data.take(candidates - lag, mode="clip") for lag in range(3)
    )
    after_text = ~_IS_SPACE[prev_byte] & (
        (prev_byte < 0x80) | ~_MAY_BE_UNICODE_SPACE[prev2_byte]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[
            _IS_SPACE[byte] & after_text
            | _IS_PERIOD_OR_COMMA[byte] & _IS_LETTER[prev_byte]
        ]
    ] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    return Segments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


def whole_segments(texts: pa.Array) -> Segments:
    """Treat each text as a single segment, which is safe for any tokenizer."""
    encoded = texts.cast(pa.large_string()).dictionary_encode()
    return Segments(
        encoded.dictionary, encoded.indices.to_numpy(), np.arange(len(texts) + 1)
    )


def splits_like_gpt2(config: dict) -> bool:
    """Return whether a tokenizer config has no normalizer and splits on the byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and _has_split_safe_added_tokens(config)
    )


def splits_like_clip(config: dict) -> bool:
    """Return whether a tokenizer config lowercases text and splits it into words, dropping whitespace."""
    # The normalizers and word pattern used by CLIP tokenizers.
    clip_normalizers = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ]
    clip_pattern = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    match config["normalizer"], config["pre_tokenizer"]:
        case {"normalizers": normalizers}, {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False},
            ]
        }:
            return (
                normalizers == clip_normalizers
                and pattern == clip_pattern
                and _has_split_safe_added_tokens(config)
            )
    return False


def _has_split_safe_added_tokens(config: dict) -> bool:
    """Return True if no added token depends on its context or spans a segment boundary."""
    added_tokens = config["added_tokens"]
    needs_context = any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    starts_at_boundary = any(
        (_IS_SPACE | _IS_PERIOD_OR_COMMA)[token["content"].encode()[0]]
        for token in added_tokens
    )
    return (
        not needs_context
        and not starts_at_boundary
        and len(cut_segments(contents).codes) == len(added_tokens)
    )
