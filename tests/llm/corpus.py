"""Helpers for building small test corpora. All texts, hosts and IDs are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  Two  words\r\n",
    "naïve İstanbul ΣΟΦΟΣ 😀 e\u0301",
    "a\u00a0 \nb\u3000 c\x0bd\x0ce\x1cf",
    "it's we're I'LL 'r 'v. ''s !'s 12345 x,y.",
    "<|endoftext|> a<|endoftext|><|end <|startoftext|>",
    "nul\x00byte",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept",
    "n_words",
    "host",
    "failed",
    "document",
    "hits",
    "contaminated",
    "text_hash",
    "cluster",
    "leader",
    "key",
    "row",
    "size",
    "taken",
    "block",
    "pieces",
    "survivor",
    "position",
    "part",
    "start",
    "scores",
    "votes",
    "best",
    "stretch",
    "page",
    "a.b",
)


def make_unique_text(length: int, seed: object) -> str:
    """Generate ``length`` random words, so that texts from different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(length))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame and append columns whose names conflict with the operators' internal columns."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def collect_without_conflicting_columns(df: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns added by ``table`` are unchanged, and return the rows without them."""
    rows = df.collect()
    assert df.columns[-len(CONFLICTING_COLUMNS) :] == list(CONFLICTING_COLUMNS)
    assert all(set(row[-len(CONFLICTING_COLUMNS) :]) == {"extra"} for row in rows)
    return [tuple(row[: -len(CONFLICTING_COLUMNS)]) for row in rows]
