"""Compute exact token counts from per-chunk state maps, without materializing tokens.

Texts are split into fixed-length chunks regardless of token boundaries. Each chunk is summarized by a
state map: its effect on the ``Transducer`` for every possible entry state. Maps are computed
independently and compose associatively, so a prefix scan over a text's maps gives its token count,
and one very large text can be distributed across many tasks.
"""

import json
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from auditsift.llm.arrays import lengths_to_offsets
from auditsift.llm.batches import cache_per_worker, text_slices
from auditsift.llm.inputs import (
    select_hashed_texts,
    load_corpus_table,
    null_to_empty,
    tokenizer_path,
)
from auditsift.llm.segments import cut_segments
from auditsift.llm.transducer import State, Transducer, check_compilable

Item = TypeVar("Item")

# The task that reads a text processes this many of its chunks. The rest are shuffled across all tasks.
_MAX_LOCAL_CHUNKS = 16


class StateMap(NamedTuple):
    """A chunk's effect on the transducer, represented without enumerating entry states.

    Only ``head`` depends on the entry state. After it, the transducer resets, emits ``tokens`` tokens
    and ends in ``exit``. If it never resets, ``head`` is the whole chunk and ``exit`` is None.
    """

    head: str
    tokens: int = 0
    exit: State | None = None


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_chars: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``tokens_by_chunk`` for each row of ``docs``.

    Counts match the ``tokenizers`` library for a byte-level BPE file, without adding special tokens.
    A special token within ``text`` counts as one. ``tokens_by_chunk`` is the cumulative count of tokens
    finalized by the end of each chunk, which shows where a text exceeds a limit.

    Null text is treated as empty and has no tokens. Texts are never truncated. Duplicate rows are
    preserved, and ids may be null.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    check_compilable(tokenizer_json)
    transducer = cache_per_worker(docs.sparkSession, Transducer, tokenizer_json)

    @arrow_udf("string")
    def state_map_udf(chunks: pa.Array) -> pa.Array:
        maps = (
            state_map
            for part in text_slices(chunks)
            for state_map in compute_state_maps(transducer(), chunks[part])
        )
        return pa.array(
            [json.dumps(state_map, ensure_ascii=False) for state_map in maps],
            pa.string(),
        )

    @arrow_udf("array<long>")
    def cumulative_counts_udf(maps_by_doc: pa.Array) -> pa.Array:
        totals = [
            cumulative_token_counts(transducer(), list(map(_parse_map, maps.as_py())))
            for maps in maps_by_doc
        ]
        return pa.array(totals, pa.list_(pa.int64()))

    key_cols = ["doc_id", "text_hash", "n_bytes"]
    is_local = col("position") < _MAX_LOCAL_CHUNKS
    chunks_df = (
        select_hashed_texts(docs)
        .withColumn("n_bytes", octet_length("text").cast("long"))
        .select(
            *key_cols,
            posexplode(
                regexp_extract_all("text", lit(rf"(?s).{{1,{chunk_chars}}}+|\A\z"), 0)
            ).alias("position", "chunk"),
        )
    )
    state_maps_df = (
        chunks_df.select(
            *key_cols,
            "position",
            when(~is_local, col("chunk")).alias("dealt"),
            state_map_udf(when(is_local, col("chunk")).otherwise("")).alias("map"),
            spark_partition_id().alias("origin"),
        )
        # Partitioning by origin keeps duplicate rows spread out; each task deduplicates its own before the final merge.
        .repartition(*key_cols, "position", "origin")
        .withColumn(
            "map",
            when(is_local, col("map")).otherwise(state_map_udf(null_to_empty("dealt"))),
        )
        .groupBy(*key_cols)
        .agg(
            sort_array(collect_set(struct("position", "map")))["map"].alias("maps"),
            count_if(col("position") == 0).alias("copies"),
        )
    )
    totals = col("totals")
    return (
        state_maps_df.withColumn("totals", cumulative_counts_udf("maps"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            "doc_id",
            "n_bytes",
            element_at(totals, -1).alias("n_tokens"),
            F.slice(totals, 1, size(totals) - 1).alias("tokens_by_chunk"),
        )
    )


def compute_state_maps(transducer: Transducer, chunks: pa.Array) -> list[StateMap]:
    """Compute each chunk's state map. Each distinct segment between two resets is processed only once."""
    distinct, codes, offsets = cut_segments(chunks)
    segments = distinct.to_numpy(zero_copy_only=False)
    token_offsets = lengths_to_offsets(
        np.fromiter(map(transducer.count, segments), np.int64)[codes]
    )

    def build_state_map(first: int, end: int) -> StateMap:
        head = segments[codes[first]] if end > first else ""
        if end - first < 2:
            return StateMap(head)
        state, emitted = transducer.run(State(), segments[codes[end - 1]])
        return StateMap(
            head,
            int(token_offsets[end - 1] - token_offsets[first + 1]) + emitted,
            state,
        )

    return list(map(build_state_map, offsets[:-1].tolist(), offsets[1:].tolist()))


def compose(transducer: Transducer, first: StateMap, second: StateMap) -> StateMap:
    """Compose the state maps of two consecutive chunks."""
    if first.exit is None:
        return second._replace(head=first.head + second.head)
    state, emitted = transducer.run(first.exit, second.head)
    if second.exit is None:
        return StateMap(first.head, first.tokens + emitted, state)
    return StateMap(
        first.head,
        first.tokens + emitted + transducer.flush(state) + second.tokens,
        second.exit,
    )


def prefix_scan(items: list[Item], combine: Callable[[Item, Item], Item]) -> list[Item]:
    """Compute an inclusive scan of ``items`` under an associative operation, in logarithmic depth (Brent-Kung)."""
    if len(items) < 2:
        return items
    prefixes = list(items)
    prefixes[1::2] = prefix_scan(list(map(combine, items[::2], items[1::2])), combine)
    prefixes[2::2] = map(combine, prefixes[1::2], items[2::2])
    return prefixes


def cumulative_token_counts(transducer: Transducer, maps: list[StateMap]) -> list[int]:
    """Return the cumulative token count after each chunk, followed by the total for the whole text."""
    boundary = StateMap("", 0, State())
    return [
        prefix.tokens
        for prefix in prefix_scan(
            [boundary, *maps, boundary], partial(compose, transducer)
        )[1:]
    ]


def _parse_map(written: str) -> StateMap:
    head, tokens, state = json.loads(written)
    return StateMap(head, tokens, state and State(*state))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    counts_df = count_tokens(
        load_corpus_table(spark, data_dir, "documents"),
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )
