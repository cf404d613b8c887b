"""A folder of Parquet tables with atomic writes: a failed write leaves existing data intact and can be retried."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltrail.functions.rows import quoted
from voltrail.scaling.joins import Lookup
from voltrail.settings import max_patches
from voltrail.sources.files import Files
from voltrail.sources.scratch import create_scratch_folder

_BATCH_COLUMN = "batch"
_SLOTS = ("a", "b")


class IncompleteTableError(RuntimeError):
    """Raised when a table has no committed version."""


class _TableVersion(NamedTuple):
    number: int
    folder: str
    schema: StructType
    options: dict


class Warehouse:
    """Manages the tables under `root` (a scratch folder by default). Supports one writer per table at a time.

    Each table alternates between two folders. A write goes to the inactive folder and commits with a small marker
    file, which switches readers to that folder. `external` maps table names to read-only DataFrames stored
    elsewhere. `after_write` is called with the table name each time `write` commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        external: Mapping[str, DataFrame] | None = None,
        after_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = (root or create_scratch_folder(spark, "warehouse")).rstrip("/")
        self._external = dict(external or {})
        self._after_write = after_write
        self._files = Files(spark)
        # Listing many partitions triggers a Spark job, so reuse the listing for versions written by this instance.
        self._listed: dict[tuple[str, int], DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, table: str) -> bool:
        """Return whether the table is external or has a committed version."""
        return table in self._external or self._latest(table) is not None

    def read(
        self,
        table: str,
        before_batch: int | None = None,
        partitions: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read a table with its patches applied. `before_batch` excludes rows appended in that batch or later.

        `partitions` is a predicate on partition values; partitions that fail it are pruned before file listing.
        """
        if table in self._external:
            return self._external[table]
        version = self._current(table)
        if partitions:
            partition_names = (
                name for name in self._files.names_in(version.folder) if "=" in name
            )
            paths = [
                f"{version.folder}/{name}"
                for name in partition_names
                if partitions(name.partition("=")[2])
            ]
            df = self._load(version.schema, *paths, basePath=version.folder)
        elif (df := self._listed.get((table, version.number))) is None:
            df = self._load(version.schema, version.folder)
        if before_batch is not None:
            df = df.filter(F.col(_BATCH_COLUMN) < before_batch)
        return self._patched(version, df.drop(_BATCH_COLUMN))

    def options(self, table: str) -> dict:
        """Return the options that a table was written with."""
        return self._current(table).options

    def create_views(self, tables: Iterable[str]) -> None:
        """Register each table's current snapshot as a temp view of the same name, skipping incomplete tables."""
        for table in filter(self.has, tables):
            self.read(table).createOrReplaceTempView(table)

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Overwrite a table and return it as stored. `options` record how it was built, for the jobs that update it."""
        version = self._next(table, df.schema, options)
        df.write.parquet(version.folder, mode="overwrite", partitionBy=partition_by)
        self._announce(version)
        if self._after_write:
            self._after_write(table)
        stored_df = self._load(df.schema, version.folder)
        if partition_by:
            self._listed[table, version.number] = stored_df
        return stored_df

    def append(
        self, table: str, df: DataFrame, batch: int, partition_by: str | None = None
    ) -> None:
        """Append `df` under the batch ID `batch`. Replaying the same batch is idempotent."""
        batch_df = df.withColumn(_BATCH_COLUMN, F.lit(batch).cast("bigint"))
        existing_version = self._latest(table)
        version = existing_version or self._next(table, batch_df.schema, {})
        if _BATCH_COLUMN not in version.schema.names:
            raise ValueError(
                f"{self.path(table)} was written whole, so batches can't be added to it"
            )
        _build_partition_overwrite_writer(
            batch_df, *filter(None, [partition_by, _BATCH_COLUMN])
        ).parquet(version.folder)
        if not existing_version:
            self._announce(version)

    def batches(self, table: str) -> set[int]:
        """Return the IDs of a table's non-empty batches. Only for tables appended to without `partition_by`."""
        names = self._files.names_in(self._current(table).folder)
        return {
            int(name.removeprefix(f"{_BATCH_COLUMN}="))
            for name in names
            if name.startswith(f"{_BATCH_COLUMN}=")
        }

    def patch(self, table: str, df: DataFrame, affected_keys: Lookup) -> DataFrame:
        """Replace the rows matching `affected_keys` with `df`, and return the new rows as stored.

        Only the new rows and tombstones for the replaced keys are written; they are merged on read. All patches
        of a table must have the same key columns.
        """
        version = self._current(table)
        columns = version.schema.names
        patch_id = len(self._patch_keys(version))
        tombstones_df = affected_keys.rows.select(
            *affected_keys.keys, F.lit(True).alias("_is_removal")
        )
        changes_df = df.select(columns).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        changes_df.withColumn("_patch", F.lit(patch_id)).write.parquet(
            _get_patch_folder(version, patch_id), mode="overwrite"
        )
        self._files.write_text(
            f"{_get_patch_folder(version, patch_id)}/_keys.json",
            json.dumps(affected_keys.keys),
        )
        return (
            self._load(changes_df.schema, _get_patch_folder(version, patch_id))
            .filter("_is_removal IS NULL")
            .select(columns)
        )

    def compact(self, table: str, *, if_due: bool = False) -> None:
        """Rewrite a table with its patches merged in; with `if_due`, only if the patch count exceeds `max_patches`."""
        version = self._latest(table)
        if version and len(self._patch_keys(version)) > (
            max_patches(self.spark) if if_due else 0
        ):
            self.write(table, self.read(table), **version.options)

    def publish(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Overwrite a plain Parquet folder for downstream tools, and return it as stored.

        `name` has the form `folder/key=value`, so Spark treats it as a partition and replaces it only after
        all new files are written. With `order`, the output is a single sorted file, which suits summaries.
        """
        self._swap(
            name,
            df.coalesce(1).sortWithinPartitions(*order) if order else df,
            format="parquet",
        )
        return self._load(df.schema, self.path(name))

    def publish_csv(
        self, name: str, summary_df: DataFrame, order: Sequence[str], n_files: int = 1
    ) -> None:
        """Like `publish`, but write a materialized summary as `n_files` sorted CSV files with a header."""
        partitioned_df = (
            summary_df.coalesce(1)
            if n_files == 1
            else summary_df.repartitionByRange(n_files, *order)
        )
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        self._swap(
            name,
            partitioned_df.sortWithinPartitions(*order),
            format="csv",
            header=True,
            escape='"',
            **whitespace_options,
        )

    def _swap(self, name: str, df: DataFrame, **options: object) -> None:
        folder, _, partition = name.rpartition("/")
        key, value = partition.split("=")
        previous_files = set(self._files.names_in(self.path(name)))
        _build_partition_overwrite_writer(df.withColumn(key, F.lit(value)), key).save(
            self.path(folder), **options
        )
        if set(self._files.names_in(self.path(name))) == previous_files:
            # Dynamic partition overwrite is a no-op for an empty DataFrame, so overwrite the folder directly.
            df.limit(0).write.save(self.path(name), mode="overwrite", **options)

    def _patched(self, version: _TableVersion, base_df: DataFrame) -> DataFrame:
        patch_keys = self._patch_keys(version)
        if not patch_keys:
            return base_df
        schema = (
            StructType(list(base_df.schema))
            .add("_is_removal", "boolean")
            .add("_patch", "integer")
        )
        changes_df = self._load(
            schema, *(_get_patch_folder(version, n) for n in range(len(patch_keys)))
        )
        keys = patch_keys[0]
        latest_patch_df = (
            changes_df.filter("_is_removal")
            .groupBy(keys)
            .agg(F.max("_patch").alias("_newest"))
        )
        row_versions_df = base_df.unionByName(
            changes_df.filter("_is_removal IS NULL"), allowMissingColumns=True
        )
        current_df = (
            Lookup(latest_patch_df, keys)
            .join(row_versions_df, "left", is_stored=True)
            .filter("_patch <=> _newest")
        )
        return current_df.select(base_df.columns)

    def _patch_keys(self, version: _TableVersion) -> list[list[str]]:
        """Return the key columns of each committed patch, oldest first."""
        patch_keys = []
        while keys := self._read_marker(
            f"{_get_patch_folder(version, len(patch_keys))}/_keys.json"
        ):
            patch_keys.append(keys)
        return patch_keys

    def _load(self, schema: StructType, *paths: str, **options: str) -> DataFrame:
        df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        # Spark puts partition columns last, so restore the schema's column order.
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def _latest(self, table: str) -> _TableVersion | None:
        versions = []
        for folder in (self.path(f"{table}/{slot}") for slot in _SLOTS):
            if marker := self._read_marker(f"{folder}/_table.json"):
                schema = StructType.fromJson(marker["schema"])
                versions.append(
                    _TableVersion(marker["number"], folder, schema, marker["options"])
                )
        return max(versions, key=lambda version: version.number, default=None)

    def _current(self, table: str) -> _TableVersion:
        if (version := self._latest(table)) is None:
            raise IncompleteTableError(
                f"{self.path(table)} is missing or incomplete; run the job that writes it"
            )
        return version

    def _next(self, table: str, schema: StructType, options: dict) -> _TableVersion:
        version_number = latest.number + 1 if (latest := self._latest(table)) else 0
        return _TableVersion(
            version_number,
            self.path(f"{table}/{_SLOTS[version_number % len(_SLOTS)]}"),
            schema,
            options,
        )

    def _announce(self, version: _TableVersion) -> None:
        marker = {
            "number": version.number,
            "schema": version.schema.jsonValue(),
            "options": version.options,
        }
        self._files.write_text(f"{version.folder}/_table.json", json.dumps(marker))

    def _read_marker(self, path: str) -> dict | list | None:
        """Parse a commit marker, returning None if the file is missing, empty or truncated."""
        try:
            return json.loads(self._files.read_text(path))
        except json.JSONDecodeError:
            return None


def _get_patch_folder(version: _TableVersion, patch_id: int) -> str:
    return f"{version.folder}/_patches/{patch_id}"


def _build_partition_overwrite_writer(
    df: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Build a dynamic partition overwrite writer, which stages its files and then replaces only the partitions in `df`."""
    return (
        df.write.partitionBy(*partition_columns)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
