"""Read and write token ids as flat binary files that a trainer can memory-map.

A dataset is a folder. Each part covers a range of ``doc_id`` and has three files, all little-endian:

- ``<part>.bin``: concatenated token ids, as uint16 if the vocabulary fits, otherwise uint32.
- ``<part>.idx``: uint64 offsets into those ids, one per document plus an end offset.
- ``<part>.docs``: an int64 ``doc_id`` per document, plus a byte that is 1 if the id is null.

The ``manifest`` Parquet table lists each part with its ``base``, the token count of all earlier parts.
It is written last, so a folder without it is incomplete. Base offsets are prefix sums over one row per
part, which lets all tasks write in parallel. Writes are idempotent: a retried task overwrites its files
with identical bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from auditsift.llm.arrays import lengths_to_offsets
from auditsift.llm.batches import (
    Batches,
    Columns,
    map_batches,
    cache_per_worker,
    split_batches,
)
from auditsift.llm.encoding import Encoder
from auditsift.llm.inputs import select_hashed_texts, load_corpus_table, tokenizer_path
from auditsift.task_files import resolve_filesystem, write_file
from auditsift.workspace import glob_paths, qualify_path, scratch_folder

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_PART_SCHEMA = "part string, id_type string, n_documents long, n_tokens long"
_DOCUMENTS_PER_READ = 1024


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Encode each ``text`` with a ``tokenizers`` file, append ``end_id``, and write the ids in ``doc_id`` order.

    Null or empty text encodes to just ``end_id``, and texts are never truncated. Duplicate rows are
    preserved. Rows with the same id are ordered by text hash, and null ids sort last. Raises
    ``FileExistsError`` if the folder already contains a dataset.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if glob_paths(spark, f"{folder}/manifest/*.parquet"):
        raise FileExistsError(f"{folder} already holds token files.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    write_partition = partial(
        _write_part,
        cache_per_worker(spark, Encoder, tokenizer_json),
        folder,
        id_type,
        end_id,
    )

    sort_cols = [col("doc_id").asc_nulls_last(), col("text_hash")]
    # Duplicate rows can be written in any order, so adding origin to the range key spreads them across tasks.
    partitioned_df = (
        select_hashed_texts(docs)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_cols, "origin")
    )
    parts_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_cols), write_partition, _PART_SCHEMA
    )
    cumulative_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    manifest_df = parts_df.withColumn(
        "base", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    )
    manifest_df.write.mode("append").parquet(f"{folder}/manifest")


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""

    def to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int64))

    return _read_token_files(spark, folder, to_list_array, "ids array<long>")


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_token_ids``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
        return list(map(crc32, np.split(ids.astype("<u4"), offsets[1:-1])))

    return _read_token_files(spark, folder, compute_checksums, "ids_crc32 long")


def export_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files with the word-level vocabulary and end id 2, and read back their checksums.

    If ``folder`` is omitted, the files go to a scratch folder that lasts until the application ends.
    """
    folder = folder or scratch_folder(docs.sparkSession, "tokens")
    write_token_files(
        docs, folder, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    return read_token_checksums(docs.sparkSession, folder)


def _write_part(
    encoder: Callable[[], Encoder],
    folder: str,
    id_type: str,
    end_id: int,
    batches: Batches,
) -> Iterator[Columns]:
    lengths, doc_records = [np.empty(0, np.int64)], []

    def encode_batches() -> Iterator[bytes]:
        for batch in split_batches(batches):
            ids, offsets = encoder().encode(batch["text"])
            lengths.append(np.diff(offsets) + 1)
            fields = [
                np.asarray(batch["doc_id"].fill_null(0)),
                np.asarray(batch["doc_id"].is_null()),
            ]
            doc_records.append(
                np.rec.fromarrays(fields, dtype=DOCUMENT_DTYPE).tobytes()
            )
            yield np.insert(ids.astype(id_type), offsets[1:], end_id).tobytes()

    (filesystem, root), part = (
        resolve_filesystem(folder),
        f"part-{TaskContext.get().partitionId():08d}",
    )
    write_file(filesystem, f"{root}/{part}.bin", encode_batches())
    offsets = lengths_to_offsets(np.concatenate(lengths))
    write_file(filesystem, f"{root}/{part}.idx", [offsets.astype("<u8").tobytes()])
    write_file(filesystem, f"{root}/{part}.docs", doc_records)
    yield [part], [id_type], [len(offsets) - 1], offsets[-1:]


def _read_token_files(
    spark: SparkSession, folder: str, transform_ids: Callable, output_field: str
) -> DataFrame:
    folder = qualify_path(spark, folder)

    def read_parts(batches: Batches) -> Iterator[Columns]:
        filesystem, root = resolve_filesystem(folder)
        # Memory-map files on a mounted disk; use range reads for object stores.
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        for part in (row for batch in batches for row in batch.to_pylist()):
            stem = f"{root}/{part['part']}"
            id_type = np.dtype(part["id_type"])
            with open_file(f"{stem}.bin") as bin_file, open_file(
                f"{stem}.idx"
            ) as idx_file, open_file(f"{stem}.docs") as docs_file:
                for start in range(0, part["n_documents"], _DOCUMENTS_PER_READ):
                    end = min(start + _DOCUMENTS_PER_READ, part["n_documents"])
                    offsets = _read_array(
                        idx_file, np.dtype("<u8"), start, end + 1
                    ).astype(np.int64)
                    doc_records = _read_array(docs_file, DOCUMENT_DTYPE, start, end)
                    yield (
                        pa.array(
                            doc_records["doc_id"].copy(),
                            mask=doc_records["is_null"].copy(),
                        ),
                        part["base"] + offsets[:-1],
                        np.diff(offsets),
                        transform_ids(
                            _read_array(bin_file, id_type, offsets[0], offsets[-1]),
                            offsets - offsets[0],
                        ),
                    )

    manifest_df = spark.read.schema(f"{_PART_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )
    partitioned_df = manifest_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_batches(
        partitioned_df,
        read_parts,
        f"doc_id long, start long, n_tokens long, {output_field}",
    )


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    file.seek(start * dtype.itemsize)
    return np.frombuffer(
        file.read_buffer((end - start) * dtype.itemsize), dtype, count=end - start
    )


def document_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, and read back each document's offset, length and checksum."""
    return export_tokens(
        load_corpus_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
    )
