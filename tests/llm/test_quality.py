from collections import Counter

import pytest

from auditsift.llm.quality import (
    QUALITY_METRICS,
    drop_low_quality,
    evaluate_hosts,
    evaluate_quality,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_without_conflicting_columns,
    make_unique_text,
    split_words,
    table,
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b\nc",
        "x\n\nx\n \n \nx \nx",
        "#1 & <b>",
        make_unique_text(60_000, 1) * 2,
    ]
    rows = [(i, text, "s") for i, text in enumerate(texts)] + [(None, "one", None)] * 2

    result = evaluate_quality(table(spark, rows)).select("doc_id", *QUALITY_METRICS)

    assert_same_rows(
        result, [(doc_id, *compute_expected_metrics(text)) for doc_id, text, _ in rows]
    )


def test_quality_rules_at_threshold_boundaries(spark):
    repeated_text = f"{make_unique_text(25, 1)} x {make_unique_text(25, 1)}"
    cases = [
        (make_unique_text(49, 0), True, False),
        (make_unique_text(50, 0), False, True),
        (f"{repeated_text} {make_unique_text(49, 2)}", False, True),
        (f"{repeated_text} {make_unique_text(48, 2)}", True, False),
        (make_unique_text(100, 3) + "#" * 25, False, True),
        (make_unique_text(100, 3) + "#" * 26, False, False),
        (f"{make_unique_text(99, 4)}\ny" + "\nx" * 8, False, True),
        (f"{make_unique_text(99, 4)}\ny" + "\nx" * 9, False, False),
    ]
    docs = table(spark, [(i, case[0], "s") for i, case in enumerate(cases)])

    assert_same_rows(
        evaluate_quality(docs).select("doc_id", "base_failed", "kept"),
        [(i, *case[1:]) for i, case in enumerate(cases)],
    )


def test_blocks_only_hosts_with_significantly_high_failure_rate(spark):
    counts_by_host = {
        **{f"fine{n}": (2, 38) for n in range(12)},
        "farm": (54, 6),
        "unlucky": (2, 1),
        None: (54, 6),
    }
    rows = [
        (i, "short" if i < n_failed else make_unique_text(60, i), host)
        for host, (n_failed, n_passed) in counts_by_host.items()
        for i in range(n_failed + n_passed)
    ]

    filtered_rows = collect_without_conflicting_columns(
        drop_low_quality(table(spark, rows))
    )

    assert_same_rows(
        filtered_rows, [row for row in rows if row[1] != "short" and row[2] != "farm"]
    )


def test_host_failure_rates_shrink_toward_fitted_prior(spark):
    rows = [
        (host, i < n_failed)
        for host, n_failed in {"a": 1, "b": 3, "c": 5}.items()
        for i in range(10)
    ]
    correlation = (0.04 / (0.3 * 0.7) - 0.1) / 0.9
    prior_strength = 1 / correlation - 1

    rates = dict(
        evaluate_hosts(spark.createDataFrame(rows, "host string, failed boolean"))
        .drop("host_blocked")
        .collect()
    )

    assert rates == pytest.approx(
        {
            host: (n + 0.3 * prior_strength) / (10 + prior_strength)
            for host, n in zip("abc", (1, 3, 5))
        }
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None)], [(1, make_unique_text(60, 1), "s"), *[(2, "", "s")] * 30]],
)
def test_applies_only_document_rules_with_fewer_than_two_hosts(spark, rows):
    assert collect_without_conflicting_columns(
        drop_low_quality(table(spark, rows))
    ) == [row for row in rows if row[1]]
