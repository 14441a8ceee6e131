import random
import re

import pytest

from auditsift.llm.decontamination import (
    ContaminationRule,
    find_benchmark_hits,
    drop_contaminated,
)
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_without_conflicting_columns,
    make_unique_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def compute_expected_contamination(text, items):
    def tokenize(value):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower().decode()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(13, len(item))
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 400], ids=["one pass", "several passes"]
)
def test_hits_match_brute_force(spark, automaton_bytes):
    rng = random.Random(5)

    def make_random_text(length):
        """Generate text from a two-word vocabulary, so anchors match often but rarely extend to a full n-gram."""
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n_"])
            for _ in range(length)
        )

    items = [
        (i, make_random_text(length))
        for i, length in enumerate([9, 12, 13, 13, 14, 19, 20, 21, 26, 27, 40, 41])
    ]
    items += [
        (None, "two words"),
        (20, None),
        (21, "?!"),
        items[4],
        (4, "ONE"),
        (30, items[6][1]),
    ]
    rows = [
        (i, text, "s")
        for i, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                *map(make_random_text, range(300)),
                make_random_text(30_000),
            ]
        )
    ]
    rows += [(None, "one", None)] * 2
    rule = ContaminationRule(automaton_bytes=automaton_bytes)

    hits_df = find_benchmark_hits(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), rule
    )

    assert_same_rows(
        hits_df.drop("spans"),
        [
            (doc_id, *compute_expected_contamination(text, items))
            for doc_id, text, _ in rows
        ],
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Café!  WHAT is -- the answer? Later: «x» forty-two."
    items = [(1, "What is the answer"), (1, "forty two")]

    hits_df = find_benchmark_hits(
        table(spark, [(1, text, "s")]), table(spark, items, ITEMS_SCHEMA)
    )

    (row,) = hits_df.collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is -- the answer",
        "forty-two",
    ]
    assert "Exchange" not in physical_plan(hits_df)


def test_drops_documents_at_five_percent_overlap(spark):
    item = make_unique_text(13, "item")
    clean_rows = [
        (1, f"{item} {make_unique_text(248, 1)}", "s"),
        (2, item.rpartition(" ")[0], "s"),
        (3, None, None),
        (None, "", "s"),
    ]
    docs = table(spark, [*clean_rows, (4, f"{item} {make_unique_text(247, 1)}", "s")])

    assert_same_rows(
        collect_without_conflicting_columns(
            drop_contaminated(docs, table(spark, [(1, item)], ITEMS_SCHEMA))
        ),
        clean_rows,
    )


def test_empty_tables(spark):
    docs, items = [(1, "text", "s")], [(1, "text")]

    assert (
        collect_without_conflicting_columns(
            drop_contaminated(table(spark, docs), table(spark, [], ITEMS_SCHEMA))
        )
        == docs
    )
    assert (
        collect_without_conflicting_columns(
            drop_contaminated(table(spark, []), table(spark, items, ITEMS_SCHEMA))
        )
        == []
    )
