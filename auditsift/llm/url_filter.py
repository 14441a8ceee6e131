"""Apply URL allow and block rules using Bloom filter cascades instead of a join.

A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Each URL
therefore has a few candidate keys, each a host suffix paired with a path prefix. The cascades are built
to be exact over all candidate keys in the corpus. Pages are never shuffled, so host skew adds no cost.
Uses only built-in Spark expressions.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_max,
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from auditsift.functions.columns import all_not_null
from auditsift.llm.bloom_cascade import Cascade
from auditsift.llm.inputs import load_corpus_table, null_to_empty, url_host, url_path
from auditsift.operators.frames import create_literal_df
from auditsift.workspace import save, stage

RULE_SCHEMA = "verdict string, host string, path string"
SECTION_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 2_000_000,
) -> DataFrame:
    """Return ``pages`` with each ``url``'s ``host`` and ``path``, the matching ``rule`` and the ``verdict``.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. The longest match wins,
    and ``block`` wins ties. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The cascades are embedded in the query plan, at under 10 bytes per rule. More than ``rules_per_pass``
    rules are applied in multiple passes, with the same result. ``pages`` is read more than once and must
    not change between reads.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A rule with a null
    path matches every path. Rules with no host or an unknown verdict are ignored. Duplicate pages are
    preserved. The four output columns overwrite existing columns with the same names.
    """
    host = url_host(concat(lit("://"), "host"))
    is_block = col("verdict") == "block"
    rule_keys_df, stats = stage(
        rules.filter(
            all_not_null("host") & (host != "") & col("verdict").isin("allow", "block")
        )
        .groupBy(_key(host, null_to_empty("path")).alias("key"))
        .agg(bool_or(is_block).alias("blocks")),
        rules=count("*"),
        blocking=count_if("blocks"),
        depths=collect_set(size(split("key.host", r"\."))),
        lengths=collect_set(length("key.path")),
    )
    urls_df = pages.select(
        struct("*").alias("page"),
        url_host().alias("host"),
        url_path().alias("path"),
        lit(None)
        .cast("struct<length: int, blocks: boolean, rule: string>")
        .alias("best"),
    )
    candidate_keys = _candidate_keys(sorted(stats["depths"]), sorted(stats["lengths"]))
    universe_df = urls_df.select(explode(candidate_keys).alias("key"))
    n_universe = universe_df.agg(approx_count_distinct(xxhash64("key"))).first()[0]

    n_passes = math.ceil(stats["rules"] / rules_per_pass)
    for pass_idx in range(n_passes):
        bucket_df = rule_keys_df.filter(pmod(F.hash("key"), lit(n_passes)) == pass_idx)
        bucket_size = stats["rules"] // n_passes
        rule_filter = Cascade.build(bucket_df, universe_df, bucket_size, n_universe)
        block_filter = Cascade.build(
            bucket_df.filter("blocks"),
            bucket_df,
            stats["blocking"] // n_passes,
            bucket_size,
        )
        best_match = greatest(
            "best", _longest_match(candidate_keys, rule_filter, block_filter)
        )
        urls_df = (save(urls_df) if pass_idx else urls_df).withColumn(
            "best", best_match
        )

    verdict = (
        when(col("best.blocks"), "block")
        .when(~col("best.blocks"), "allow")
        .otherwise(default)
    )
    page_struct = col("page")
    for field_name, source_col in {
        "host": "host",
        "path": "path",
        "rule": "best.rule",
    }.items():
        page_struct = page_struct.withField(field_name, col(source_col))
    return urls_df.select(
        page_struct.withField("verdict", verdict).alias("page")
    ).select("page.*")


def _key(host: Column, path: Column) -> Column:
    return struct(host.alias("host"), path.alias("path"))


def _candidate_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build a URL's candidate keys, limited to the host label counts and path lengths used by the rules."""
    host, path = col("host"), col("path")
    host_suffixes = array_distinct(
        transform(
            lit(host_depths).cast("array<int>"),
            lambda n: call_function("substring_index", host, lit("."), -n),
        )
    )
    prefix_lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length(path)
    )
    return flatten(
        transform(
            host_suffixes,
            lambda suffix: transform(
                prefix_lengths, lambda n: _key(suffix, left(path, n))
            ),
        )
    )


def _longest_match(keys: Column, rule_filter: Cascade, block_filter: Cascade) -> Column:
    def build_match(key: Column) -> Column:
        rule = concat(key["host"], key["path"])
        return struct(
            length(rule).alias("length"),
            block_filter.contains(key).alias("blocks"),
            rule.alias("rule"),
        )

    return array_max(transform(F.filter(keys, rule_filter.contains), build_match))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``SECTION_RULES``, which block certain language sections of some hosts."""
    classified_df = classify_urls(
        load_corpus_table(spark, data_dir, "pages"),
        create_literal_df(spark, SECTION_RULES, RULE_SCHEMA),
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")
