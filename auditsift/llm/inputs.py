"""Corpus table loading, tokenizer paths, and shared column expressions for parsing text and URLs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    xxhash64,
)

from auditsift.functions.columns import ColumnOrName, to_column

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD = r"[^\x20\x09-\x0D]+"


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def null_to_empty(text: ColumnOrName = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(to_column(text).cast("string"), lit(""))


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (never null) and a ``text_hash`` that distinguishes rows sharing an id."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(null_to_empty()).alias("text_hash"),
        null_to_empty().alias("text"),
    )


def words(text: ColumnOrName = "text") -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def url_host(url: ColumnOrName = "url") -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    host = regexp_extract(null_to_empty(url), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: ColumnOrName = "url") -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)
