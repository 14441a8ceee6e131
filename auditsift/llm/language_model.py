"""A naive Bayes language classifier over hashed byte trigrams, fitted on all labelled texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit

from auditsift.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    text_bytes,
    text_slices,
)
from auditsift.llm.inputs import null_to_empty

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Fraction of each language's probability mass that is spread uniformly to smooth unseen trigrams.
_UNSEEN_SHARE = 0.01
_SLICE_BYTES = 1 << 20
_LETTERS_ONLY = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the trigram hash buckets, with one row per entry in ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_languages: int = 256) -> "LanguageModel":
        """Fit the model by counting the trigrams in ``text`` per ``lang``. The model uses 256 kB per language.

        Rows with no label or no letters are ignored. If no rows remain, the only language is ``und``.
        """
        train_df = labelled_df.filter(col("lang").isNotNull()).select(
            "lang", _pad_text(col("text")).alias("text")
        )
        languages = sorted(
            row.lang
            for row in train_df.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(f"There are over {max_languages} different labels.")
        partial_counts_df = map_batches(
            train_df, partial(_count_trigrams, languages), "cell long, n long"
        )
        totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((len(languages), _BUCKETS))
        counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        has_trigrams = counts.any(axis=1)
        if not has_trigrams.any():
            return cls([UNDETERMINED], np.zeros((1, _BUCKETS), np.float32))
        frequencies = counts[has_trigrams] / counts[has_trigrams].sum(
            axis=1, keepdims=True
        )
        smoothed = (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / _BUCKETS
        return cls(
            [name for name, seen in zip(languages, has_trigrams) if seen],
            np.log(smoothed).astype(np.float32),
        )

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return an array of the full text's log likelihood in each language; all zeros if it has no letters.

        Each byte appears in three trigrams, so the sum is divided by three.
        """
        log_probs_bc = spark.sparkContext.broadcast(self.log_probabilities)

        def score_batch(texts: pa.Array) -> np.ndarray:
            text_indices, buckets = _extract_trigrams(texts)
            return (
                np.column_stack(
                    [
                        np.bincount(text_indices, row[buckets], len(texts))
                        for row in log_probs_bc.value
                    ]
                )
                / 3
            )

        @arrow_udf("array<double>")
        def score_udf(texts: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [
                    score_batch(texts[chunk])
                    for chunk in text_slices(texts, _SLICE_BYTES)
                ]
            )
            return pa.FixedSizeListArray.from_arrays(
                scores.ravel(), scores.shape[1]
            ).cast(pa.list_(pa.float64()))

        return score_udf(_pad_text(text))


def _pad_text(text: Column) -> Column:
    return concat(lit(" "), null_to_empty(text), lit(" "))


def _extract_trigrams(padded_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each letter-centred trigram. Padding stops them from spanning texts."""
    data, offsets = text_bytes(pc.utf8_lower(padded_texts))
    letters = _LETTERS_ONLY[data]
    centre_is_letter = letters[1:-1] != 0x20
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[centre_is_letter]
    text_indices = np.repeat(np.arange(len(padded_texts)), np.diff(offsets))[1:-1][
        centre_is_letter
    ]
    return text_indices, trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS


def _count_trigrams(languages: list[str], batches: Batches) -> Iterator[Columns]:
    counts = np.zeros(len(languages) * _BUCKETS, np.int64)
    labels = pa.array(languages, pa.string())
    for batch in split_batches(batches, _SLICE_BYTES):
        text_indices, buckets = _extract_trigrams(batch["text"])
        language_offsets = (
            pc.index_in(batch["lang"], value_set=labels).to_numpy().astype(np.int64)
            * _BUCKETS
        )
        np.add.at(counts, language_offsets[text_indices] + buckets, 1)
    yield np.flatnonzero(counts), counts[counts > 0]
