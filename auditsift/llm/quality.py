"""Document-level quality rules and host-level blocking.

Each document is checked against a set of rules. Failures are aggregated by host, and each host's
failure rate is smoothed toward the corpus mean with a beta prior fitted to all hosts. A host whose
rate is high with enough confidence is blocked, which also drops its passing documents. Uses only
built-in Spark expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_samp,
    xxhash64,
)

from auditsift.functions.columns import ColumnOrName, bind, to_column
from auditsift.llm.inputs import WORD, load_corpus_table, null_to_empty, words
from auditsift.operators.joins import broadcast_if_small, lookup_join
from auditsift.workspace import save, stage

SYMBOL_PATTERN = "[#*$%&|<>]"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Clamp the intraclass correlation (the between-host share of variance) so that the prior is proper.
_LEAST_CORRELATION, _MOST_CORRELATION = 1e-6, 0.5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for failing a document and blocking a host.

    The first two thresholds are the base rules. A host is blocked if its smoothed failure rate, minus
    ``host_margin`` posterior standard deviations, exceeds both ``max_host_rate`` and the prior mean.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 70
    max_host_rate: float = 0.5
    host_margin: float = 2.0


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: ColumnOrName = "source"
) -> DataFrame:
    """Return ``doc_id``, the ``text`` metrics and the quality flags for each row of ``docs``.

    ``base_failed`` flags a base rule violation and ``failed`` flags any violation. ``host_rate`` is
    the host's smoothed failure rate. ``kept`` is true unless ``failed`` or ``host_blocked`` is. For
    web pages, pass ``url_host()`` as ``host``.

    Null or empty text has no words and fails. Texts are never truncated. Rows with a null host have
    no rate and are evaluated on the document rules only. Duplicate rows are counted separately, and
    ids may be null.
    """
    return _apply_quality_rules(docs, col("doc_id"), rules, host)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: ColumnOrName = "source"
) -> DataFrame:
    """Filter ``docs`` to the rows that ``evaluate_quality`` keeps, preserving all columns."""
    return (
        _apply_quality_rules(docs, struct("*").alias("document"), rules, host)
        .filter("kept")
        .select("document.*")
    )


def compute_text_metrics(text: ColumnOrName = "text") -> Column:
    """Return a struct column of the ``QUALITY_METRICS``.

    The metrics count words, code points in words, symbols, duplicates of earlier lines (ignoring
    lines without words), and words covered by a repeated word trigram.
    """
    lines = F.filter(split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD))

    def build_metrics(word_array: Column) -> Column:
        values = (
            size(word_array),
            length(concat_ws("", word_array)),
            regexp_count(null_to_empty(text), lit(SYMBOL_PATTERN)),
            bind(
                lines,
                lambda all_lines: size(all_lines) - size(array_distinct(all_lines)),
            ),
            _count_repeated_words(word_array),
        )
        return struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(QUALITY_METRICS, values)
            ]
        )

    return bind(words(text), build_metrics)


def evaluate_hosts(
    results_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` flags by ``host`` into ``host_rate`` and ``host_blocked``."""
    doc_count = col("documents")
    failure_rate = col("failures") / col("documents")
    hosts_df, moments = stage(
        results_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("failed").alias("failures")),
        mean=avg(failure_rate),
        variance=var_samp(failure_rate),
        noise=avg(1 / doc_count),
    )
    mean, strength = _estimate_beta_prior(**moments)
    smoothed_rate = (col("failures") + mean * strength) / (doc_count + strength)
    stddev = sqrt(
        greatest(smoothed_rate * (1 - smoothed_rate), lit(0.0))
        / (doc_count + strength + 1)
    )
    blocked = smoothed_rate - rules.host_margin * stddev > max(
        rules.max_host_rate, mean
    )
    return hosts_df.select(
        "host", smoothed_rate.alias("host_rate"), blocked.alias("host_blocked")
    )


def _estimate_beta_prior(
    mean: float | None, variance: float | None, noise: float | None
) -> tuple[float, float]:
    """Estimate the prior's mean and strength (in documents) by the method of moments.

    Hosts are weighted equally so that a very large one doesn't dominate the prior. ``noise`` is the
    fraction of the maximum possible variance expected from sampling if all hosts had the same rate.
    """
    correlation = (
        (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if variance and noise < 1
        else 0.0
    )
    return (
        mean or 0.0,
        1 / min(max(correlation, _LEAST_CORRELATION), _MOST_CORRELATION) - 1,
    )


def _apply_quality_rules(
    docs: DataFrame, payload: Column, rules: QualityRules, host: ColumnOrName
) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words)
        | (100 * col("n_dup_lines") > rules.max_dup_line_percent * col("n_lines"))
    )
    n_lines = size(split(null_to_empty(), "\n")).cast("long")
    # Materialize the metrics: both sides of the join need them, and recomputing costs far more than writing.
    metrics_df = save(
        docs.select(
            payload,
            to_column(host).alias("host"),
            n_lines.alias("n_lines"),
            inline(array(compute_text_metrics())),
        )
        .withColumns({"base_failed": base_failed, "failed": failed})
        .drop("n_lines")
    )
    blocked = coalesce("host_blocked", lit(False))
    return lookup_join(
        metrics_df, broadcast_if_small(evaluate_hosts(metrics_df, rules)), ["host"]
    ).select(
        *metrics_df.columns,
        "host_rate",
        blocked.alias("host_blocked"),
        (~col("failed") & ~blocked).alias("kept")
    )


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by a repeated trigram, sorting to find duplicates in O(n log n).

    Integers sort much faster than strings, so each trigram is first packed into a long with its hash in
    the upper 32 bits and its position in the lower. Only trigrams that share a hash are compared as text.
    """

    def pack_trigram(word: Column, i: Column) -> Column:
        return shiftleft(
            xxhash64(word, word_array[i + 1], word_array[i + 2]), 32
        ).bitwiseOR(i.cast("long"))

    def get_trigram(i: Column) -> Column:
        return struct(
            concat_ws(" ", word_array[i], word_array[i + 1], word_array[i + 2]).alias(
                "words"
            ),
            i.alias("at"),
        )

    first_words = F.slice(word_array, 1, greatest(size(word_array) - 2, lit(0)))
    candidates = _entries_with_duplicate_keys(
        transform(first_words, pack_trigram), lambda packed: shiftright(packed, 32)
    )
    positions = transform(candidates, lambda packed: packed.bitwiseAND((1 << 32) - 1))
    repeated = _entries_with_duplicate_keys(
        transform(positions, get_trigram), lambda trigram: trigram["words"]
    )
    return size(
        array_distinct(
            flatten(transform(repeated["at"], lambda i: array(i, i + 1, i + 2)))
        )
    )


def _entries_with_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the array entries whose key occurs more than once. ``key_fn`` must return the leading sort key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                key_fn(get(sorted_entries, i + step)) == key_fn(entry)
                for step in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_entries, has_duplicate_key)

    return bind(sort_array(entries), filter_duplicates)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    quality_df = evaluate_quality(load_corpus_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "host_rate", "host_blocked"
    )
