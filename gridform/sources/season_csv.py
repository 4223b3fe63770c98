"""Cached season CSV files: `race_2022.csv`, `quali_2022.csv` and `sprint_2024.csv` for each series.

The files differ in which columns they have and in what order. Spark's CSV reader binds columns by
position, so each file is split here by its own header instead. That needs no shuffle: a frame of
`series_id`, `file_name` and `csv_text` goes in, and every file is taken apart where it lies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import SEASON_FILE_KEY, SESSION_LABELS
from gridform.functions.times import parse_duration
from gridform.functions.values import empty_to_null, parse_number
from gridform.operators.frames import create_empty_df
from gridform.sources.files import path_exists
from gridform.sources.schemas import SCHEMAS

# Maps each output column to its CSV header name and parser.
CSV_COLUMNS = {
    "event_name": ("EventName", empty_to_null),
    "driver": ("FullName", empty_to_null),
    "team": ("TeamName", empty_to_null),
    "pos": ("Position", parse_number),
    "grid_pos": ("GridPosition", parse_number),
    "status": ("Status", empty_to_null),
    "points": ("Points", parse_number),
    "q1_s": ("Q1", parse_duration),
    "q2_s": ("Q2", parse_duration),
    "q3_s": ("Q3", parse_duration),
    "q1": ("Q1", empty_to_null),
    "q2": ("Q2", empty_to_null),
    "q3": ("Q3", empty_to_null),
    "laps": ("Laps", parse_number),
}
ENTRY_COLUMNS = ("event_name", "driver", "team", "pos", "grid_pos", "status", "points")

_FILE_NAME_PATTERN = rf"^(?:{'|'.join(SESSION_LABELS.values())})_\d{{4}}\.csv\z"

# Possessive quantifiers prevent backtracking and stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_season_folder(
    spark: SparkSession, folder: str, default_series_id: int = 0
) -> DataFrame:
    """Read a folder's CSV files as `series_id`, `file_name` and `csv_text`; a missing folder yields no rows.

    The series ID is parsed from the parent folder name (`17` or `series_id=17`), falling back to
    `default_series_id`.
    """
    if not path_exists(spark, folder):
        return create_empty_df(spark, SCHEMAS["season_files"])
    binary_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    path_cols = parse_file_path(default_series_id)
    non_empty_files_df = binary_df.select(
        *path_cols, F.col("content").cast("string").alias("csv_text")
    )
    # The scan skips empty files, but they count towards season completeness, so recover them from the file listing.
    listing_df = spark.createDataFrame(
        [(path,) for path in binary_df.inputFiles()], "path string"
    ).select(*path_cols)
    empty_files_df = listing_df.join(
        non_empty_files_df, ["series_id", "file_name"], "left_anti"
    )
    return non_empty_files_df.unionByName(
        empty_files_df.withColumn("csv_text", F.lit(""))
    )


def parse_file_path(default_series_id: int = 0) -> list[Column]:
    """Extract `series_id` and `file_name` from the `path` column."""
    series_id = F.regexp_extract("path", r"/(?:series_id=)?(-?\d+)/[^/]*$", 1).try_cast(
        "bigint"
    )
    return [
        F.coalesce(series_id, F.lit(default_series_id)).alias("series_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
    ]


def season_files(files_df: DataFrame) -> DataFrame:
    """Keep files that match the season file name pattern, and derive `season` and `session_type` from the name."""
    name = F.col("file_name")
    session_type = F.coalesce(
        *[
            F.when(name.startswith(label), session)
            for session, label in SESSION_LABELS.items()
        ]
    )
    season = F.regexp_extract(name, r"\d{4}", 0).try_cast("int")
    return files_df.filter(name.rlike(_FILE_NAME_PATTERN)).withColumns(
        {"season": season, "session_type": session_type}
    )


def _fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _with_header_and_body(files_df: DataFrame) -> DataFrame:
    """Add each file's column names as `header` and its remaining non-empty lines as `body`."""
    lines_df = files_df.withColumn(
        "lines", F.array_remove(F.split("csv_text", r"\r?\n"), "")
    )
    header = F.transform(_fields(F.get("lines", 0)), _unquote)
    return lines_df.withColumns(
        {"header": header, "body": F.slice("lines", 2, F.array_size("lines"))}
    )


def _matches_header_length(fields: Column) -> Column:
    return F.coalesce(F.array_size(fields) == F.array_size("header"), F.lit(False))


def _malformed_lines() -> Column:
    return F.filter("body", lambda line: ~_matches_header_length(_fields(line)))


def parse_rows(
    files_df: DataFrame,
    columns: Sequence[str] = (*ENTRY_COLUMNS, "q1_s", "q2_s", "q3_s"),
) -> DataFrame:
    """Parse the output of `season_files` into typed rows, numbered per file.

    Missing columns and unparseable values are null.
    """
    column_specs = {name: CSV_COLUMNS[name] for name in columns}
    column_positions = {
        name: F.nullif(F.array_position("header", header_name).cast("int"), F.lit(0))
        for name, (header_name, _) in column_specs.items()
    }
    records = F.filter(F.transform("body", _fields), _matches_header_length)
    return (
        _with_header_and_body(files_df)
        .withColumns(column_positions)
        .select(
            *SEASON_FILE_KEY,
            *column_specs,
            F.posexplode(records).alias("index", "fields"),
        )
        .withColumns({name: F.try_element_at("fields", name) for name in column_specs})
        .withColumns({name: _unquote(F.col(name)) for name in column_specs})
        .select(
            *SEASON_FILE_KEY,
            (F.col("index") + 1).alias("row_no"),
            *[
                parser(F.col(name)).alias(name)
                for name, (_, parser) in column_specs.items()
            ],
        )
    )


def get_rejected_lines(files_df: DataFrame) -> DataFrame:
    """Return the season file lines that `parse_rows` rejects, with their file and rejection reason."""
    reason = F.when(_fields(F.col("line")).isNull(), "broken_quoting").otherwise(
        "field_count"
    )
    rejected_df = _with_header_and_body(files_df).select(
        *SEASON_FILE_KEY, "file_name", F.explode(_malformed_lines()).alias("line")
    )
    return rejected_df.withColumn("reason", reason)


def line_counts(files_df: DataFrame) -> DataFrame:
    """Count the parsed and rejected lines of each file from `season_files`, and flag empty files."""
    counts_df = _with_header_and_body(files_df).withColumn(
        "n_rejected", F.array_size(_malformed_lines())
    )
    return counts_df.select(
        *SEASON_FILE_KEY,
        (F.col("csv_text") == "").alias("is_empty"),
        (F.array_size("body") - F.col("n_rejected")).alias("n_rows"),
        "n_rejected",
    )
