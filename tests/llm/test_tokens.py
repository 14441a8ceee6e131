"""Test token counts and token files against the tokenizers library's output for unchunked text."""

import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, normalizers

from auditsift.llm.encoding import Encoder
from auditsift.llm.inputs import tokenizer_path
from auditsift.llm.token_counts import (
    count_tokens,
    document_token_counts,
    prefix_scan,
    cumulative_token_counts,
    compute_state_maps,
)
from auditsift.llm.token_files import (
    document_token_files,
    export_tokens,
    read_token_ids,
    write_token_files,
)
from auditsift.llm.transducer import Transducer
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_unique_text, table

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"   \n\n\t\r'''.,!-=slvretdmA1é😀中Σİ\u00a0\u0085\u2028\u3000\u1680\u180e\u0301\x1c\x00²<|",
    "the",
    "ing",
    "'ll",
    "000",
    "--------",
    "<|endoftext|>",
    "<|endof",
    "<|startoftext|>",
]


def encode_with_reference_tokenizer(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def jumbles():
    """Generate fuzz inputs dense in pre-tokenizer edge cases, plus some random Unicode strings."""
    rng = random.Random(3)
    edge_cases = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(6000)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    return (
        edge_cases
        + ["".join(map(chr, rng.choices(code_points, k=20))) for _ in range(300)]
        + ["a" * 999, "-" * 300]
    )


@pytest.mark.parametrize("max_transitions", [500_000, 50])
def test_transducer_counts_match_reference_tokenizer(jumbles, max_transitions):
    transducer = Transducer(
        Path(tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8"), max_transitions
    )

    assert list(map(transducer.count, jumbles)) == list(
        map(len, encode_with_reference_tokenizer(BYTE_LEVEL, jumbles))
    )


def test_state_maps_compose_across_arbitrary_chunk_boundaries(jumbles):
    transducer = Transducer(
        Path(tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8")
    )
    for i, (text, ids) in enumerate(
        zip(jumbles, encode_with_reference_tokenizer(BYTE_LEVEL, jumbles))
    ):
        chunk_size = 1 + i % 11
        chunks = pa.array(
            [
                text[start : start + chunk_size]
                for start in range(0, len(text) + 1, chunk_size)
            ]
        )
        assert cumulative_token_counts(
            transducer, compute_state_maps(transducer, chunks)
        )[-1] == len(ids), text


def test_prefix_scan_preserves_order():
    for length in range(12):
        letters = "abcdefghijk"[:length]
        assert prefix_scan(list(letters), str.__add__) == [
            letters[: end + 1] for end in range(length)
        ]


def test_count_tokens_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, make_unique_text(20_000, 1), "😀" * 700, "x" * 5000]
    rows = (
        [(i, text, "s") for i, text in enumerate(texts)]
        + [(None, texts[-3], None)] * 2
        + [(3, "other", "s")]
    )

    counts = count_tokens(table(spark, rows), tokenizer_path(BYTE_LEVEL), chunk_chars=7)

    expected = zip(
        rows, encode_with_reference_tokenizer(BYTE_LEVEL, [row[1] for row in rows])
    )
    assert_same_rows(
        counts.drop("tokens_by_chunk"),
        [(row[0], len((row[1] or "").encode()), len(ids)) for row, ids in expected],
    )


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(table(spark, []), tokenizer_path(WORD_LEVEL))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@pytest.mark.parametrize(
    "normalizer",
    [None, normalizers.Prepend("x")],
    ids=["by segments", "by whole texts"],
)
def test_encoder_ids_match_reference_tokenizer(jumbles, name, normalizer):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    if normalizer:
        tokenizer.normalizer = normalizer
    encoder = Encoder(tokenizer.to_str(), memory_bytes=100_000)
    for start in range(0, len(jumbles), 500):
        ids, offsets = encoder.encode(pa.array(jumbles)[start : start + 500])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in jumbles[start : start + 500]
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_rows_in_order(spark, tmp_path, end_id, id_type):
    texts = [
        *EDGE_CASE_TEXTS,
        make_unique_text(20_000, 1),
        *[make_unique_text(3, seed) for seed in range(1100)],
    ]
    rows = (
        [(-9, "twice", "s")] * 2
        + [(i, text, None) for i, text in enumerate(texts)]
        + [(None, "last", "s")]
    )
    expected = [
        [*ids, end_id]
        for ids in encode_with_reference_tokenizer(WORD_LEVEL, [row[1] for row in rows])
    ]

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            table(spark, rows[::-1]), str(tmp_path), tokenizer_path(WORD_LEVEL), end_id
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    stored_rows = read_token_ids(spark, str(tmp_path)).orderBy("start").collect()
    parts = [np.memmap(path, id_type, "r") for path in sorted(tmp_path.glob("*.bin"))]
    flat_ids = np.concatenate(parts).tolist()
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert (
        len(parts) > 1
        and [flat_ids[row.start : row.start + row.n_tokens] for row in stored_rows]
        == expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, rows), str(tmp_path), tokenizer_path(WORD_LEVEL), end_id
        )


def test_queries_match_reference_on_sample_documents(spark, tables):
    docs = (
        pq.read_table(f"{tables}/sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    counts = list(map(len, encode_with_reference_tokenizer(BYTE_LEVEL, docs["text"])))
    expected_ids = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer(WORD_LEVEL, docs["text"])
    ]
    offsets = np.cumsum([0, *map(len, expected_ids)]).tolist()

    assert_same_rows(
        document_token_counts(spark, f"{tables}/sf0.001"),
        [
            (doc_id, len(text.encode()), n, n > 1024)
            for doc_id, text, n in zip(docs["doc_id"], docs["text"], counts)
        ],
    )
    assert_same_rows(
        document_token_files(spark, f"{tables}/sf0.001"),
        zip(docs["doc_id"], offsets, map(len, expected_ids), map(crc32, expected_ids)),
    )


def test_empty_table(spark):
    assert count_tokens(table(spark, []), tokenizer_path(BYTE_LEVEL)).collect() == []
    assert export_tokens(table(spark, [])).collect() == []
