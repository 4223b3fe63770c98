"""Store result rows as season CSV files, one folder per series, in the format that `season_csv` reads."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import SEASON_FILE_KEY, SESSION_LABELS
from gridform.functions.times import format_duration
from gridform.sources.files import qualify_uri
from gridform.sources.season_csv import CSV_COLUMNS, parse_file_path

BYTES_PER_BATCH = 4 * 2**20


def _format_text_field(text: Column) -> Column:
    """Quote a text field and replace line breaks with spaces, since the parser splits on lines first."""
    return F.concat(
        F.lit('"'),
        F.replace(F.translate(text, "\r\n", "  "), F.lit('"'), F.lit('""')),
        F.lit('"'),
    )


def _format_number_field(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number.cast("string"))


_FIELD_FORMATTERS = {
    "driver": _format_text_field,
    "team": _format_text_field,
    "pos": _format_number_field,
    "grid_pos": _format_number_field,
    "q1_s": format_duration,
    "q2_s": format_duration,
    "q3_s": format_duration,
    "status": _format_text_field,
    "points": _format_number_field,
    "event_name": _format_text_field,
}


def to_season_files(df: DataFrame) -> DataFrame:
    """Serialize rows to CSV files that `parse_rows` can read. Negative times and infinite numbers are left empty."""
    header = ",".join([*(CSV_COLUMNS[name][0] for name in _FIELD_FORMATTERS), "Year"])
    fields = [
        F.coalesce(formatter(F.col(name)), F.lit(""))
        for name, formatter in _FIELD_FORMATTERS.items()
    ]
    lines = F.sort_array(
        F.collect_list(
            F.struct("row_no", F.concat_ws(",", *fields, "season").alias("line"))
        )
    )
    prefix = F.coalesce(
        *[
            F.when(F.col("session_type") == session, label)
            for session, label in SESSION_LABELS.items()
        ]
    )
    return df.groupBy(*SEASON_FILE_KEY).agg(
        F.format_string("%s_%04d.csv", prefix, "season").alias("file_name"),
        F.concat_ws("\n", F.lit(header), lines["line"], F.lit("")).alias("csv_text"),
    )


def write_season_files(files_df: DataFrame, folder: str, replace: bool) -> None:
    """Write each `csv_text` to `<folder>/<series_id>/<file_name>`, preserving the order within each partition.

    Each file is written atomically, so tasks are safe to retry. Existing files are skipped unless `replace` is set.
    Executors need access to the folder through `pyarrow.fs`, because Spark's writers cannot set file names.
    """
    uri = qualify_uri(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for series_id, name, text in zip(*batch.columns, strict=True):
                target_path = f"{root}/{series_id}/{name}"
                temp_path = f"{root}/{series_id}/.{uuid.uuid4().hex}.draft"
                if replace or fs.get_file_info(target_path).type == FileType.NotFound:
                    fs.create_dir(f"{root}/{series_id}")
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(text.as_buffer())
                    fs.move(temp_path, target_path)
            yield batch.select(["file_name"])

    written_df = files_df.select("series_id", "file_name", "csv_text").mapInArrow(
        write_partition, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def read_season_files(
    spark: SparkSession, folder: str, with_text: bool = True
) -> DataFrame:
    """Return the same output as `read_season_folder`, reading through `pyarrow.fs` on the executors.

    Series folders are distributed across tasks, which list and read them in parallel. A Spark scan would list every
    file on the driver and launch a task per few dozen files. If `with_text` is false, no file is opened.
    """
    uri = qualify_uri(spark, folder)

    def list_root_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        entries = fs.get_file_info(FileSelector(root, allow_not_found=True))
        yield pa.record_batch(
            {"path": pa.array([entry.path for entry in entries], pa.string())}
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = FileSystem.from_uri(uri)[0]
        files = []
        n_bytes = 0
        pending_entries = [
            entry
            for batch in batches
            for entry in fs.get_file_info(batch["path"].to_pylist())
        ]
        while pending_entries:
            entry = pending_entries.pop()
            name, content = entry.base_name, b""
            if name.startswith(".") or (name.startswith("_") and "=" not in name):
                continue
            if entry.type == FileType.Directory:
                pending_entries += fs.get_file_info(FileSelector(entry.path))
            elif entry.is_file and name.endswith(".csv"):
                if with_text:
                    with fs.open_input_file(entry.path) as file:
                        content = file.read()
                files.append({"path": entry.path, "content": content})
                n_bytes += len(entry.path) + len(content)
            if n_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files)
                files, n_bytes = [], 0
        if files:
            yield pa.RecordBatch.from_pylist(files)

    paths_df = spark.range(1, numPartitions=1).mapInArrow(
        list_root_entries, "path string"
    )
    files_df = paths_df.repartition(
        2 * spark.sparkContext.defaultParallelism
    ).mapInArrow(read_partition, "path string, content binary")
    text_cols = [F.col("content").cast("string").alias("csv_text")] if with_text else []
    # Hint a sort-merge join: Spark would estimate the size from the single source row and broadcast the files.
    return files_df.select(*parse_file_path(), *text_cols).hint("merge")
