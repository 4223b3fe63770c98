"""Read and write the input tables. Each is a Parquet file or folder named `<table>.parquet`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    NullType,
    NumericType,
    StructField,
    StructType,
)

from gridform.operators.frames import create_empty_df
from gridform.sources.files import path_exists
from gridform.sources.schemas import OPTIONAL_TABLES, SCHEMAS
from gridform.sources.versions import VersionedFolder


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of an incompatible type."""


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table without schema validation. A missing optional table yields an empty DataFrame."""
    path = f"{data_dir}/{table}.parquet"
    if (
        table in OPTIONAL_TABLES
        and not path_exists(spark, path)
        and path_exists(spark, str(data_dir))
    ):
        return create_empty_df(spark, SCHEMAS[table])
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, validate it against its declared schema and select the declared columns."""
    return conform_to_schema(
        read_raw_table(spark, data_dir, table), SCHEMAS[table], table
    )


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], data_dir: str
) -> None:
    """Write input tables with their declared schemas and commit them atomically as a new folder version."""
    folder = VersionedFolder(spark, data_dir)
    version = folder.next_version()
    for table, df in tables.items():
        conform_to_schema(df, SCHEMAS[table], table).write.parquet(
            f"{folder.location(version)}/{table}.parquet"
        )
    folder.commit(version, {"tables_in": version})


def resolve_tables_dir(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the latest version committed by `write_tables`, falling back to `data_dir` itself."""
    folder = VersionedFolder(spark, data_dir)
    version = (folder.current() or {}).get("tables_in")
    return folder.location(version) if version else folder.path


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream using its declared schema."""
    return stream_files(
        spark, f"{data_dir}/{table}.parquet", SCHEMAS[table], files_per_batch
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None,
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a folder, as a stream."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a plain path only for folders; the braces make it a glob, which also matches a file.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the columns of `schema`, filling missing optional ones with null. Raise `SchemaError` on a mismatch."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{field.name} is absent"
        for field in schema
        if not field.nullable and field.name not in actual_types
    ] + [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if field.name in actual_types
        and not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(
        *[
            _cast_to_declared_type(field, actual_types.get(field.name))
            for field in schema
        ]
    )


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(declared, ArrayType):
        return _is_compatible_type(actual.elementType, declared.elementType)
    if isinstance(actual, StructType) and isinstance(declared, StructType):
        return all(
            field.name in actual.names
            and _is_compatible_type(actual[field.name].dataType, field.dataType)
            for field in declared
        )
    if isinstance(declared, IntegralType | DoubleType):
        return isinstance(
            actual,
            NullType
            | (NumericType if isinstance(declared, DoubleType) else IntegralType),
        )
    return isinstance(actual, NullType) or actual == declared


def _cast_to_declared_type(field: StructField, actual: DataType | None) -> Column | str:
    # Nested fields are read by name, whereas a cast would match them by position.
    if actual == field.dataType or isinstance(actual, ArrayType):
        return field.name
    return (
        (F.lit(None) if actual is None else F.col(field.name))
        .cast(field.dataType)
        .alias(field.name)
    )
