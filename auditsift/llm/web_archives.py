"""Convert legacy ARC files (versions 1 and 2) to WARC 1.1, and read WARC files.

The first pass indexes every record. Spark derives each record's WARC identifier, date, type and
digests from that index, and finds duplicate payloads across the collection. The second pass streams
each ARC file into one WARC file using the matching index rows. Payloads are never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from posixpath import basename

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    encode,
    length,
    lit,
    overlay,
    regexp_replace,
    replace,
    rpad,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from auditsift.functions.columns import nulls_last_key
from auditsift.llm.archive_records import (
    Archive,
    gzip_member,
    measure_block,
    open_archive,
)
from auditsift.llm.batches import map_rows
from auditsift.operators.joins import lookup_join
from auditsift.task_files import resolve_filesystem, write_file
from auditsift.workspace import qualify_path, save, temporary_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = (
    "path string, number long, url string, address string, date string, content_type string, declared_length long, "
    "length long, block_digest string, http_head string, payload_digest string"
)
_CONVERSION_SCHEMA = "arc_path string, path string, n_records long, n_faults long"
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to string, http_head string, "
    "payload_bytes long, payload_digest string, intact boolean, truncated boolean, payload binary"
)
# URL namespace for name-based UUIDs (RFC 9562).
_URL_NAMESPACE = "6ba7b8119dad11d180b400c04fd430c8"


def convert_arc_files(
    files_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
    gzip_level: int = 3,
) -> DataFrame:
    """Convert the ARC file at each fully qualified ``path`` to a WARC file in ``folder``.

    Returns one row per ``arc_path`` with the output ``path``, ``n_records`` and ``n_faults``, which counts
    the places where unreadable lines were skipped or compressed data was corrupt. Reruns are byte-identical.

    The version block becomes ``warcinfo``, an HTTP response ``response`` and anything else ``resource``.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first keeps
    its payload and the rest become ``revisit`` records. They are ordered by ``precedence``, an expression
    over ``url``, ``date`` and ``http_head`` that defaults to the date, with nulls last. Ties are broken
    by file and record position.

    Records shorter than their declared length are kept and marked as truncated, and invalid dates
    become the Unix epoch. Records may be empty or of any length. Null paths are ignored, duplicate
    paths are converted once, and a file without records produces an empty output file.
    """
    spark = files_df.sparkSession
    with temporary_folder(spark, "arc-index") as temp_dir:
        paths_df = save(_distinct_paths(files_df), temp_dir)
        index_df = save(
            _describe(
                map_rows(_repartition_paths(paths_df), _index_files, _INDEX_SCHEMA),
                precedence,
            ),
            temp_dir,
        )
        # A sentinel row precedes each file's records, so that files without records are reported too.
        plan_df = _with_headers(index_df, min_revisit_bytes).unionByName(
            paths_df, allowMissingColumns=True
        )
        sorted_df = plan_df.repartition(
            _num_shuffle_partitions(files_df), "path"
        ).sortWithinPartitions("path", asc_nulls_first("number"))
        return save(
            map_rows(
                sorted_df,
                partial(_write_files, qualify_path(spark, folder), gzip_level),
                _CONVERSION_SCHEMA,
            )
        )


def read_warc_files(files_df: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the WARC file at each fully qualified ``path``, returning one row per record.

    ``payload`` is null if ``payloads`` is false. Sizes and SHA-256 digests are computed from the bytes
    read, except that revisits use their declared payload digest. A record is ``intact`` if it matches
    its declared length and, if present, its SHA-256 block digest.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            with open_archive(path) as archive:
                yield from (
                    _warc_row(headers, chunks, payloads)
                    for headers, chunks in archive.warc_records()
                )

    return map_rows(
        _repartition_paths(_distinct_paths(files_df)), read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return response and revisit records, joining each revisit to its referenced response as ``original``."""
    records_df = save(records_df)
    responses_df, revisits_df = (
        records_df.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals_df = responses_df.select(
        col("record_id").alias("refers_to"), struct("*").alias("original")
    )
    return responses_df.unionByName(
        lookup_join(revisits_df, originals_df, ["refers_to"]), allowMissingColumns=True
    )


def _distinct_paths(files_df: DataFrame) -> DataFrame:
    return files_df.select("path").filter(col("path").isNotNull()).distinct()


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition to a fixed count to prevent AQE coalescing: path rows are tiny but expensive to process."""
    return paths_df.repartition(_num_shuffle_partitions(paths_df))


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _index_files(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in rows:
        with open_archive(path) as archive:
            for record_index, (headers, chunks) in enumerate(archive.arc_records()):
                header_values = [
                    headers[name] for name in ("url", "address", "date", "content_type")
                ]
                yield path, record_index, *header_values, int(
                    headers["length"]
                ), *measure_block(chunks)


def _describe(index_df: DataFrame, precedence: Column | None) -> DataFrame:
    """Map each record's ARC header fields to their WARC equivalents."""
    http_head = encode("http_head", "ISO-8859-1")
    iso_timestamp = regexp_replace(
        rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    valid_timestamp = when(
        iso_timestamp.try_cast("timestamp_ntz").isNotNull(), iso_timestamp
    ).otherwise("1970-01-01T00:00:00")
    record_type = (
        when(col("url").startswith("filedesc:") & (length(http_head) == 0), "warcinfo")
        .when(length(http_head) > 0, "response")
        .otherwise("resource")
    )
    return index_df.select(
        "path",
        "number",
        "length",
        "block_digest",
        "payload_digest",
        record_type.alias("kind"),
        _name_based_uuid(concat_ws("#", "path", "number", "block_digest")).alias(
            "record_id"
        ),
        replace(replace("url", lit(" "), lit("%20")), lit("\r"), lit("%0D")).alias(
            "url"
        ),
        concat(valid_timestamp, lit("Z")).alias("date"),
        when(~col("address").isin("-", "0", "0.0.0.0"), col("address")).alias(
            "address"
        ),
        when(col("content_type").contains("/"), col("content_type")).alias(
            "content_type"
        ),
        (col("length") < col("declared_length")).alias("truncated"),
        length(http_head).alias("head_bytes"),
        sha2(http_head, 256).alias("head_digest"),
        (valid_timestamp if precedence is None else precedence).alias("precedence"),
    )


def _name_based_uuid(name: Column) -> Column:
    hex_digest = sha1(concat(unhex(lit(_URL_NAMESPACE)), name.cast("binary")))
    # The 13th hex digit holds the version, and the high bits of the 17th hold the variant.
    variant = translate(substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(hex_digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _with_headers(index_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each record's ``path``, ``number``, WARC ``header`` and, for revisits, the block length to keep."""
    is_response = col("kind") == "response"
    is_dedup_candidate = (
        is_response
        & ~col("truncated")
        & (col("length") - col("head_bytes") >= min_revisit_bytes)
    )
    first_record = F.min(
        nulls_last_key("precedence", "path", "number", "record_id", "url", "date")
    ).alias("first")
    duplicate_payloads_df = (
        index_df.filter(is_dedup_candidate)
        .groupBy("payload_digest")
        .agg(first_record, count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select(
            "payload_digest",
            struct("first.record_id", "first.url", "first.date").alias("first"),
        )
    )
    is_revisit = coalesce(
        is_dedup_candidate & (col("first.record_id") != col("record_id")), lit(False)
    )
    is_capture = col("kind") != "warcinfo"
    block_digest = when(is_revisit, col("head_digest")).otherwise(col("block_digest"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise(col("kind")),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": when(is_capture, col("url")),
        "WARC-IP-Address": when(is_capture, col("address")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.url")),
        "WARC-Refers-To-Date": when(is_revisit, col("first.date")),
        "WARC-Truncated": when(col("truncated"), "unspecified"),
        "WARC-Block-Digest": concat(lit("sha256:"), block_digest),
        "WARC-Payload-Digest": when(
            is_capture, concat(lit("sha256:"), "payload_digest")
        ),
        "Content-Type": when(
            is_response, "application/http;msgtype=response"
        ).otherwise(coalesce("content_type", lit("application/octet-stream"))),
        "Content-Length": when(is_revisit, col("head_bytes"))
        .otherwise(col("length"))
        .cast("string"),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in headers.items()]
    return lookup_join(index_df, duplicate_payloads_df, ["payload_digest"]).select(
        "path",
        "number",
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit("\r\n")).alias("header"),
        when(is_revisit, col("head_bytes")).alias("kept_bytes"),
    )


def _write_files(
    folder: str, gzip_level: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    filesystem, root = resolve_filesystem(folder)

    def compress_records(
        archive: Archive, plan_rows: Iterator[tuple]
    ) -> Iterator[bytes]:
        nonlocal records_written
        for (_, chunks), (_, _, header, kept_bytes) in zip(
            archive.arc_records(), plan_rows, strict=True
        ):
            block = chunks if kept_bytes is None else [next(chunks)[:kept_bytes]]
            yield from gzip_member(
                chain([header.encode()], block, [b"\r\n\r\n"]), gzip_level
            )
            records_written += 1

    for path, plan_rows in groupby(rows, key=lambda row: row[0]):
        next(plan_rows)
        stem = basename(path).removesuffix(".gz").removesuffix(".arc")
        filename, records_written = (
            f"{stem}-{sha256(path.encode()).hexdigest()[:16]}.warc.gz",
            0,
        )
        with open_archive(path) as archive:
            write_file(
                filesystem, f"{root}/{filename}", compress_records(archive, plan_rows)
            )
        yield path, f"{folder}/{filename}", records_written, archive.faults


def _warc_row(
    headers: dict[str, str], chunks: Iterator[bytes], include_payload: bool
) -> tuple:
    content = b"".join(chunks) if include_payload else None
    block = measure_block([content] if include_payload else chunks)
    record_type = headers.get("warc-type")
    declared_block_digest = headers.get("warc-block-digest", "")
    is_intact = headers.get("content-length") == str(block.length) and (
        not declared_block_digest.startswith("sha256:")
        or declared_block_digest == f"sha256:{block.digest}"
    )
    declared_payload_digest = headers.get("warc-payload-digest", "").removeprefix(
        "sha256:"
    )
    payload_digest = (
        declared_payload_digest if record_type == "revisit" else block.payload_digest
    )
    return (
        headers.get("warc-record-id"),
        record_type,
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        headers.get("warc-refers-to"),
        block.http_head,
        block.length - len(block.http_head),
        payload_digest,
        is_intact,
        "warc-truncated" in headers,
        content and content[len(block.http_head) :],
    )
