"""Five-stage pipeline that converts raw documents into token files for training.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All but the
last preserve the input columns, including any extra ones. Each result is written to shared storage
before the next stage reads it, so executor loss only reruns tasks from one stage.
Every stage accepts empty input and processes texts of any length in full.
"""

from pyspark.sql import DataFrame, SparkSession

from auditsift.llm.decontamination import drop_contaminated
from auditsift.llm.inputs import load_corpus_table
from auditsift.llm.mixing import mix_sources, rotating_weights
from auditsift.llm.near_duplicates import drop_near_duplicates
from auditsift.llm.quality import drop_low_quality
from auditsift.llm.token_files import export_tokens
from auditsift.workspace import save, temporary_folder


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources where most documents fail.

    Null and empty texts are dropped. Other nulls have no effect, and duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Duplicate rows are reduced to one. Rows with no words or a null ID are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table.

    Null and empty texts are kept. Other nulls have no effect, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, load_corpus_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample, truncate and upsample documents to match source weights that cycle through 1, 2 and 3.

    Output rows keep their original document ID. Null and empty texts are never sampled, null is treated
    as a separate source, and duplicate rows are counted individually.
    """
    return mix_sources(docs, rotating_weights).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row as token IDs in ``doc_id`` order, and return its offset, length and checksum.

    Null or empty text yields only the end-of-text token. Null IDs sort last, and all duplicates are written.
    """
    return export_tokens(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(
    spark: SparkSession, data_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the token file index.

    If ``token_folder`` is omitted, the token files are deleted when the application exits.
    """
    docs = load_corpus_table(spark, data_dir, "documents")
    with temporary_folder(spark, "corpus") as staging_dir:
        for _, stage_fn in STAGES[:-1]:
            docs = save(stage_fn(spark, docs, data_dir), staging_dir)
        return write_tokens(spark, docs, data_dir, token_folder)
