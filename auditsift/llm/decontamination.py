"""Detect benchmark questions and answers in training documents using an Aho-Corasick automaton.

Both sides are normalised: A-Z is lowercased, and any run of non-alphanumeric ASCII characters is a
word separator. A window is a word n-gram of a benchmark item, or the whole item if it is shorter. A
document word counts as a hit if it is covered by a matching window.

Indexing every window would store each benchmark word thirteen times. Instead, the automaton stores each
item once, split into anchors of half a window, so that every window contains a complete anchor.
Documents are scanned once, without a shuffle, and each anchor match is extended word by word.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import takewhile

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from auditsift.llm.arrays import lengths_to_offsets
from auditsift.llm.batches import cache_per_worker
from auditsift.llm.inputs import load_corpus_table, null_to_empty
from auditsift.workspace import save

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_HITS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_SCHEMA}"
)
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching ``window_words``-grams cover at least ``min_percent`` of its words.

    The automaton uses about 100 bytes per byte of benchmark. A benchmark larger than
    ``automaton_bytes`` is searched in multiple passes, with the same result.
    """

    window_words: int = 13
    min_percent: int = 5
    automaton_bytes: int = 8 << 20


class _Matcher:
    """Aho-Corasick automaton that maps each anchor to its surrounding words in every item containing it."""

    def __init__(
        self, items: Iterable[tuple[str | None, bytes]], window_words: int
    ) -> None:
        contexts = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = tuple(text.translate(_NORMALISATION_TABLE).split())
            min_words = min(window_words, len(words))
            anchor_len = (
                min_words if min_words < window_words else (window_words + 1) // 2
            )
            context_len = min_words - anchor_len
            for i in range(0, len(words) - anchor_len + 1, anchor_len) if words else ():
                before = words[max(i - context_len, 0) : i]
                after = words[i + anchor_len : i + anchor_len + context_len]
                contexts[words[i : i + anchor_len]][before[::-1], after, min_words].add(
                    item_id
                )
        self._automaton = ahocorasick.Automaton()
        for anchor, anchor_contexts in contexts.items():
            self._automaton.add_word(
                _join_padded_words(anchor),
                (len(anchor), tuple(anchor_contexts.items())),
            )
        self._automaton.make_automaton()

    def scan(self, text: bytes, previous_hits: dict | None) -> dict:
        """Return the hits in a text, merged with those from previous passes."""
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        ranges = (
            {(span["first_word"], span["end_word"]) for span in previous_hits["spans"]}
            if previous_hits
            else set()
        )
        matched_ids = set(previous_hits["item_ids"]) if previous_hits else set()
        padded_text, prev_pos, end = _join_padded_words(words), 0, 0
        for pos, (anchor_len, contexts) in (
            self._automaton.iter(padded_text) if len(self._automaton) else ()
        ):
            end, prev_pos = end + padded_text.count(" ", prev_pos, pos), pos
            start = end - anchor_len
            for (before, after, min_words), item_ids in contexts:
                left = _common_prefix_length(
                    before, words[max(start - len(before), 0) : start][::-1]
                )
                right = _common_prefix_length(after, words[end : end + len(after)])
                if left + anchor_len + right >= min_words:
                    ranges.add((start - left, end + right))
                    matched_ids |= item_ids
        spans = _original_spans(text, normalised, ranges) if ranges else []
        n_hit = sum(end - start for start, end, _, _ in spans)
        return {
            "n_words": len(words),
            "n_hit": n_hit,
            "item_ids": sorted(matched_ids - {None}),
            "spans": spans,
        }


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` per row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``; a question and its answers may be rows sharing an id.
    ``item_ids`` lists the items with a matching window, sorted as strings. ``spans`` are the maximal runs
    of matched words, as zero-based, end-exclusive word and code point offsets into the original ``text``.

    Null or empty text has no words in either input. Texts are never truncated. Items with a null id
    produce hits but are omitted from ``item_ids``. Duplicate documents each get a row, and ids may be null.
    """
    return _flag_contamination(docs, col("doc_id"), benchmark, rule).select(
        "doc_id", "hits.*", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_benchmark_hits`` flags as contaminated, preserving all columns."""
    flagged_df = _flag_contamination(
        docs, struct("*").alias("document"), benchmark, rule
    )
    return flagged_df.where(~col("contaminated")).select("document.*")


def _flag_contamination(
    docs: DataFrame, passthrough: Column, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items_df = benchmark.select(
        col("item_id").cast("string"), null_to_empty().cast("binary").alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length("text") + octet_length(null_to_empty("item_id")))
    ).first()[0]
    n_passes = math.ceil((total_bytes or 1) / rule.automaton_bytes)
    schema = StructType.fromDDL(_HITS_SCHEMA)

    df = docs.select(
        passthrough,
        null_to_empty().cast("binary").alias("text"),
        lit(None).cast(schema).alias("hits"),
    )
    for pass_index in range(n_passes):
        items = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_passes)) == pass_index
        ).collect()
        hits = _apply_matcher(
            docs.sparkSession,
            [(item_id, bytes(text)) for item_id, text in items],
            rule,
            schema,
        )
        df = (save(df) if pass_index else df).withColumn("hits", hits)
    n_hit = col("hits.n_hit")
    return df.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= rule.min_percent * col("hits.n_words")),
    )


def _apply_matcher(
    spark: SparkSession, items: list[tuple], rule: ContaminationRule, schema: StructType
) -> Column:
    get_matcher = cache_per_worker(spark, _Matcher, items, rule.window_words)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan_udf(texts: pa.Array, previous_hits: pa.Array) -> pa.Array:
        scan = get_matcher().scan
        return pa.array(
            [
                scan(text.as_py(), hits)
                for text, hits in zip(texts, previous_hits.to_pylist())
            ],
            arrow_type,
        )

    return scan_udf("text", "hits")


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. Decodes to one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _common_prefix_length(expected: Sequence[bytes], actual: Sequence[bytes]) -> int:
    return sum(takewhile(bool, map(bytes.__eq__, expected, actual)))


def _original_spans(
    text: bytes, normalised: bytes, ranges: set[tuple[int, int]]
) -> list[tuple[int, ...]]:
    """Merge overlapping or adjacent word ranges and add their code point offsets in the original text."""
    word_starts, word_ends = _true_runs(np.frombuffer(normalised, np.uint8) != 0x20)
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(word_starts) + 1) for bounds in zip(*ranges)
    )
    start, end = _true_runs(np.cumsum(start_counts - end_counts) > 0)
    char_offsets = lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    spans = np.column_stack(
        [start, end, char_offsets[word_starts[start]], char_offsets[word_ends[end - 1]]]
    )
    return list(map(tuple, spans.tolist()))


def _true_runs(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's overlap with the benchmark, in matched words and matched items."""
    hits_df = find_benchmark_hits(
        *[
            load_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        ]
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
