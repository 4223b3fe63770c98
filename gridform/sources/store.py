"""Versioned storage for job output tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridform.operators.frames import union_by_name
from gridform.operators.skew import attach
from gridform.sources.files import remove_owned_dir
from gridform.sources.versions import VersionedFolder

# These options let commas, quotes, line breaks and leading or trailing whitespace round-trip unchanged.
# Multiline CSV files are not splittable, so files are kept small.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}
FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}


class StoredTable:
    """A merge-on-read Parquet or CSV table with atomic overwrites and upserts.

    An upsert writes only the incoming rows, and `read` filters out the rows they supersede. Once `max_parts`
    upserts accumulate, they are compacted. If their keys include the season, compaction rewrites only
    the affected seasons. Each compaction also deletes this instance's versions that were already unreferenced,
    so a DataFrame from `read` stays readable until the second compaction after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        max_parts: int = 24,
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.max_parts = max_parts
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.folder.current() is not None

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        version = self._write(df, self.file_format)
        bases = [{"version": version, "seasons": None, "outdated": []}]
        manifest = {
            "schema": df.schema.jsonValue(),
            "format": self.file_format,
            "bases": bases,
        }
        self.folder.commit(version, manifest | {"keys": None, "upserts": []})

    def upsert(
        self, df: DataFrame, keys: Sequence[str], touched: DataFrame | None = None
    ) -> None:
        """Replace all stored rows for each key in `df`. This operation is idempotent.

        Args:
            df: The new rows; a key may have multiple rows.
            keys: The columns that identify a group of rows to replace together.
            touched: All keys to replace, including any to delete because they have no rows in `df`.
        """
        manifest = self.folder.current()
        if manifest is None:
            self.replace(df)
            return
        schema = StructType.fromJson(manifest["schema"])
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.folder.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        if (
            manifest["keys"] not in (None, list(keys))
            or len(manifest["upserts"]) >= self.max_parts
        ):
            self._fold(manifest)
            manifest = self.folder.current()
        version = self._write(df.select(*schema.names), manifest["format"])
        if touched is not None:
            location = f"{self.folder.location(version)}/keys"
            options = FORMAT_OPTIONS[manifest["format"]]
            touched.select(*keys).distinct().write.save(
                location, manifest["format"], **options
            )
        upsert = {"version": version, "keys_in": "rows" if touched is None else "keys"}
        self.folder.commit(
            version,
            manifest | {"keys": list(keys), "upserts": [*manifest["upserts"], upsert]},
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        manifest = self.folder.current()
        if manifest is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        part_dfs = [
            self._load(manifest, part)
            for part in manifest["bases"] + manifest["upserts"]
        ]
        if manifest["upserts"]:
            keys = manifest["keys"]
            key_versions_df = (
                self._written_keys(manifest)
                .groupBy(*keys)
                .agg(F.max("_version").alias("_replaced_in"))
            )
            # An anti join would be pushed below the union and run once for every part.
            joined_df = attach(union_by_name(part_dfs[:-1]), key_versions_df, keys)
            part_dfs = [
                part_dfs[-1],
                joined_df.filter(
                    F.col("_version") >= F.coalesce("_replaced_in", F.lit(0))
                ),
            ]
        return union_by_name(part_dfs).drop("_version", "_replaced_in")

    def unused_folders(self) -> list[str]:
        """List the older version folders that are no longer referenced, for a retention job to delete."""
        manifest = self.folder.current()
        active_versions = (
            [part["version"] for part in manifest["bases"] + manifest["upserts"]]
            if manifest
            else []
        )
        older_versions = [
            version
            for version in self.folder.versions()
            if version < max(active_versions, default=0)
        ]
        return [
            self.folder.location(version)
            for version in older_versions
            if version not in active_versions
        ]

    def _write(self, df: DataFrame, file_format: str) -> int:
        version = self.folder.next_version()
        location = self.folder.location(version)
        df.write.save(
            f"{location}/rows",
            file_format,
            partitionBy=self.partition_by,
            **FORMAT_OPTIONS[file_format],
        )
        self._own_folders.add(location)
        return version

    def _load(self, manifest: dict, part: dict, subdir: str = "rows") -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        file_format = manifest["format"]
        read_schema = (
            schema
            if subdir == "rows"
            else StructType([schema[key] for key in manifest["keys"]])
        )
        path = f"{self.folder.location(part['version'])}/{subdir}"
        part_df = self.spark.read.load(
            path, file_format, read_schema, **FORMAT_OPTIONS[file_format]
        )
        current_df = (
            part_df.filter(~_in_seasons(part["outdated"]))
            if part.get("outdated")
            else part_df
        )
        return current_df.select(
            *read_schema.names, F.lit(part["version"]).alias("_version")
        )

    def _written_keys(self, manifest: dict) -> DataFrame:
        upsert_dfs = (
            self._load(manifest, upsert, upsert["keys_in"])
            for upsert in manifest["upserts"]
        )
        return union_by_name(
            df.select(*manifest["keys"], "_version") for df in upsert_dfs
        )

    def _fold(self, manifest: dict) -> None:
        for location in self._own_folders.intersection(self.unused_folders()):
            remove_owned_dir(self.spark, location)
            self._own_folders.remove(location)
        if "season" not in manifest["keys"]:
            self.replace(self.read())
            return
        seasons = [
            row.season
            for row in self._written_keys(manifest)
            .select("season")
            .distinct()
            .collect()
        ]
        version = self._write(
            self.read().filter(_in_seasons(seasons)), manifest["format"]
        )
        old_bases = [
            base | {"outdated": list({*base["outdated"], *seasons})}
            for base in manifest["bases"]
        ]
        active_bases = [
            base
            for base in old_bases
            if base["seasons"] is None or set(base["seasons"]) - set(base["outdated"])
        ]
        bases = [
            *active_bases,
            {"version": version, "seasons": seasons, "outdated": []},
        ]
        self.folder.commit(
            version, manifest | {"bases": bases, "keys": None, "upserts": []}
        )


def _in_seasons(seasons: list[int | None]) -> Column:
    season = F.col("season")
    return F.when(season.isNull(), None in seasons).otherwise(
        season.isin([s for s in seasons if s is not None])
    )
