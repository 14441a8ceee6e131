"""Daily CSV reports: ``<output_dir>/<yyyy-MM-dd>/<name>.csv``.

Non-null values are double-quoted and nulls are unquoted empty fields. Spark's CSV writer can't make
that distinction, so the records are built with column expressions.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    substring_index,
    transform,
    url_decode,
)
from pyspark.sql.types import StructField, TimestampType

from auditsift.functions.columns import quoted_column, first_match
from auditsift.functions.times import format_report_time
from auditsift.operators.frames import create_literal_df, union_all
from auditsift.task_files import resolve_filesystem, read_blocks, write_file
from auditsift.workspace import (
    checkpoint,
    exists,
    make_folder,
    qualify_path,
    temporary_folder,
)

_RECORDS_PER_WRITE = 4096


@dataclass(frozen=True)
class Report:
    """A report written as one file per day, sorted ascending by ``order`` with nulls last.

    The ``dt`` column selects the output directory and is omitted from the CSV, unless a fixed ``day`` is given.
    The ``hidden`` columns are always omitted. The ``carried`` struct is computed with each row and passed
    through to the result, so callers can reuse it without recomputing the rows.
    """

    name: str
    rows: DataFrame
    order: Sequence[Column]
    hidden: Sequence[str] = ()
    carried: Column | None = None
    day: str | None = None

    @property
    def fields(self) -> list[StructField]:
        """The report's output columns."""
        excluded_cols = self.hidden if self.day else ["dt", *self.hidden]
        return [field for field in self.rows.schema if field.name not in excluded_cols]

    @property
    def header(self) -> str:
        """The CSV header row."""
        return ",".join(
            '"' + field.name.replace('"', '""') + '"' for field in self.fields
        )


class WriteResult(NamedTuple):
    """The number of ``rows`` written per ``(dt, name)``, and the checkpointed ``records``."""

    rows: dict[tuple[str, str], int]
    records: DataFrame

    @property
    def carried(self) -> DataFrame:
        """The ``carried`` struct of each data row, flattened into columns."""
        return self.records.filter("is_row").select("carried.*")


def write_reports(
    reports: Sequence[Report], days: Sequence[str], output_dir: str
) -> WriteResult:
    """Write one file per report and day, even if it has no rows, overwriting any existing file.

    All reports are sorted and rendered together, with parallelism that scales with their size. Each
    task writes part files, which are then concatenated byte for byte into the final reports.
    """
    spark = reports[0].rows.sparkSession
    make_folder(spark, output_dir)
    headers = create_literal_df(
        spark, [(r.name, r.header) for r in reports], "name string, record string"
    )
    headers = headers.withColumns(
        {"dt": explode(lit(list(days)).cast("array<string>")), "is_row": lit(False)}
    )
    bodies = [
        _render_records(report, report_index, days)
        for report_index, report in enumerate(reports)
    ]
    # A unique tiebreaker lets the sort split many identical records across tasks, avoiding skew.
    records = checkpoint(
        union_all([headers, *bodies]).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    sort_keys = [
        asc_nulls_last(name) for name in records.columns if name.startswith("key_")
    ]
    sorted_df = records.orderBy("dt", "name", "is_row", *sort_keys, "record", "serial")
    with temporary_folder(spark, "report-pieces") as staging:
        counts = _merge_part_files(
            _write_part_files(sorted_df, staging),
            staging,
            qualify_path(spark, output_dir),
        ).collect()
    return WriteResult({(row.dt, row.name): row.records - 1 for row in counts}, records)


def invalidate_report(
    spark: SparkSession, output_dir: str, dt: str, name: str, reason: str
) -> None:
    """Overwrite a stale report from an earlier run, if one exists, with the failure reason."""
    if exists(spark, f"{output_dir}/{_file_name(dt, name)}"):
        failure_df = create_literal_df(spark, [(reason,)], "hunt_failed string")
        write_reports([Report(name, failure_df, [], day=dt)], [dt], output_dir)


def read_records(
    spark: SparkSession, output_dir: str, reports: Sequence[Report]
) -> DataFrame:
    """Read saved reports into ``report``, ``is_header`` and ``csv_record`` (record text) columns."""
    if not reports:
        return spark.createDataFrame(
            [], "report string, is_header boolean, csv_record string"
        )
    col_names = [
        f"cell_{index}"
        for index in range(max(len(report.fields) for report in reports))
    ]
    parsed_df = spark.read.csv(
        output_dir,
        ", ".join(f"{name} string" for name in col_names),
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
        multiLine=True,
        escape='"',
        lineSep="\n",
        # The default nullValue (an empty string) would also read quoted empty strings as null.
        nullValue=uuid.uuid4().hex,
    )
    file_predicates = [
        col("_metadata.file_name") == f"{report.name}.csv" for report in reports
    ]
    record = first_match(
        (
            predicate,
            _csv_record([col(name) for name in col_names[: len(report.fields)]]),
        )
        for predicate, report in zip(file_predicates, reports)
    )
    return parsed_df.select(
        # Decode twice: the date is URL-encoded in the directory name, and Spark encodes the path again.
        url_decode(url_decode(substring_index("_metadata.file_path", "/", -2))).alias(
            "report"
        ),
        record.isin([report.header for report in reports]).alias("is_header"),
        record.alias("csv_record"),
    ).filter(col("csv_record").isNotNull())


def _file_name(dt: str, name: str) -> str:
    """Return the report's relative path, escaping ``dt`` to prevent path traversal through values like ".."."""
    return f"{quote(dt.replace('/', '-')).replace('.', '%2E')}/{name}.csv"


def _csv_record(values: Sequence[Column]) -> Column:
    quote_char = lit('"')
    cells = transform(
        array(*values),
        lambda x: concat(quote_char, replace(x, quote_char, lit('""')), quote_char),
    )
    return array_join(cells, ",", null_replacement="")


def _render_records(
    report: Report, report_index: int, days: Sequence[str]
) -> DataFrame:
    values = [
        (
            format_report_time(quoted_column(field.name))
            if isinstance(field.dataType, TimestampType)
            else quoted_column(field.name).cast("string")
        )
        for field in report.fields
    ]
    dt = lit(report.day) if report.day else col("dt")
    return report.rows.filter(dt.isin(list(days))).select(
        dt.alias("dt"),
        lit(report.name).alias("name"),
        lit(True).alias("is_row"),
        _csv_record(values).alias("record"),
        lit(report.carried).alias("carried"),
        *[
            key.alias(f"key_{report_index}_{key_index}")
            for key_index, key in enumerate(report.order)
        ],
    )


def _write_part_files(sorted_df: DataFrame, staging: str) -> DataFrame:
    """Write one part file per day, report and Spark partition. Files from failed attempts are never returned."""
    group_cols = ["dt", "name", "part"]

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, staging_dir = resolve_filesystem(staging)
        rows = (
            row
            for batch in batches
            for row in zip(*[values.to_pylist() for values in batch.columns])
        )
        for key, group_rows in groupby(rows, key=lambda row: row[:-1]):
            part_file, count = uuid.uuid4().hex, 0
            with filesystem.open_output_stream(f"{staging_dir}/{part_file}") as sink:
                while records := [
                    row[-1] for row in islice(group_rows, _RECORDS_PER_WRITE)
                ]:
                    sink.write(("\n".join(records) + "\n").encode())
                    count += len(records)
            yield pa.record_batch(
                [[value] for value in (*key, part_file, count)],
                names=[*group_cols, "piece", "records"],
            )

    keyed_df = sorted_df.withColumn("part", spark_partition_id().cast("long")).select(
        *group_cols, "record"
    )
    return keyed_df.mapInArrow(
        write_parts, "dt string, name string, part bigint, piece string, records bigint"
    )


def _merge_part_files(
    part_files: DataFrame, staging: str, output_dir: str
) -> DataFrame:
    def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs, source_dir = resolve_filesystem(staging)
        target_fs, target_dir = resolve_filesystem(output_dir)
        for batch in batches:
            for report in batch.to_pylist():
                part_paths = [
                    f"{source_dir}/{part['piece']}" for part in report["pieces"]
                ]
                target_path = f"{target_dir}/{_file_name(report['dt'], report['name'])}"
                write_file(target_fs, target_path, read_blocks(source_fs, part_paths))
            yield batch.select(["dt", "name", "records"])

    manifest_df = part_files.groupBy("dt", "name").agg(
        sort_array(collect_list(struct("part", "piece"))).alias("pieces"),
        F.sum("records").alias("records"),
    )
    repartitioned_df = manifest_df.repartition(
        part_files.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        concat_parts, "dt string, name string, records bigint"
    )
