"""Plain partitioned Parquet tables with partition-level overwrites and upserts.

Every write is idempotent and can be retried after an interruption. A table supports one writer at
a time. Writes are not atomic across partitions, so a reader may see a partially applied change.
"""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from blocktime import storage
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.ordering import get_latest_per_key
from blocktime.schemas import to_ddl

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path``, partitioned by integer, date or simple (unescaped) string columns.

    A partition's name is its directory relative to ``path``, such as ``year=2023/month=3``.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return storage.exists(self.spark, self.path)

    def partition(self, *values: object) -> str:
        """Return the partition name for the given partition column values."""
        return "/".join(
            f"{name}={_NULL_PARTITION if value is None else value}"
            for name, value in zip(self.partition_by, values, strict=True)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted names of the partitions present in ``df``."""
        partitions_df = df.select(*self.partition_by).distinct()
        return sorted(self.partition(*values) for values in partitions_df.collect())

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{p}" for p in partitions]
        )
        existing_paths = [path for path in paths if storage.exists(self.spark, path)]
        if not existing_paths:
            return create_local_dataframe(self.spark, [], to_ddl(self.columns))
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*existing_paths).select(*self.columns)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to write fewer files. Spark splits skewed partitions."""
        return df.hint("rebalance", *self.partition_by)

    def replace(self, df: DataFrame, partitions: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        A partition listed in ``partitions`` is truncated if ``df`` has no rows for it.
        """
        previous_files = {
            name: next(
                storage.glob_paths(self.spark, f"{self.path}/{name}/part-*"), None
            )
            for name in (partitions if self.exists() else ())
        }
        writer = df.select(*self.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.partition_by).parquet(self.path, mode="overwrite")
        # Dynamic overwrite skips partitions that receive no rows, so their old files still exist.
        for name, file in previous_files.items():
            if file is not None and storage.exists(self.spark, file):
                empty_df = self.read([]).drop(*self.partition_by)
                empty_df.write.parquet(f"{self.path}/{name}", mode="overwrite")

    def rewrite(
        self, partitions: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite partitions with the result of applying ``transform`` to their current rows.

        A failure during the overwrite would lose the only copy of those rows. The new data is
        therefore staged next to the table first, and a manifest points to it until it is published.
        The next rewrite completes any pending manifest that it finds.
        """
        self._finish_interrupted_rewrites()
        df = self.clustered(transform(self.read(partitions))).select(*self.columns)
        with storage.scratch_folder(self.spark, f"{self.path}.rewrites") as staging_dir:
            manifest = {"rows": f"{staging_dir}/rows", "partitions": list(partitions)}
            df.sortWithinPartitions(*self.partition_by).write.parquet(manifest["rows"])
            # The manifest has its own directory so that it is deleted before the staged data.
            with storage.scratch_folder(self.spark, staging_dir) as manifest_dir:
                storage.write_json(self.spark, f"{manifest_dir}/pending.json", manifest)
                self._publish(manifest)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Upsert ``df``, keeping the latest row per key according to ``order_by``.

        The key must determine the partition. Only affected partitions are read, and new partitions
        are written directly. If the table already exists, ``df`` is scanned more than once.
        """
        df = df.select(*self.columns)
        if self.exists():
            self._finish_interrupted_rewrites()
            affected = self.partitions_of(df)
            existing = [
                name
                for name in affected
                if storage.exists(self.spark, f"{self.path}/{name}")
            ]
            in_existing_partition = self._partition_name().isin(existing)
            updates_df = df.filter(in_existing_partition)
            df = df.filter(~in_existing_partition)
            if existing:
                self.rewrite(
                    existing,
                    lambda old_df: get_latest_per_key(
                        old_df.union(updates_df), keys, order_by
                    ),
                )
            if existing == affected:
                return
        self.replace(self.clustered(get_latest_per_key(df, keys, order_by)))

    def _partition_name(self) -> Column:
        """Return a column expression for each row's partition name, matching :meth:`partition`."""
        values = (
            coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
            for name in self.partition_by
        )
        segments = (
            concat(lit(f"{name}="), v) for name, v in zip(self.partition_by, values)
        )
        return concat_ws("/", *segments)

    def _publish(self, manifest: Mapping) -> None:
        staged_df = self.spark.read.schema(to_ddl(self.columns)).parquet(
            manifest["rows"]
        )
        self.replace(staged_df, manifest["partitions"])

    def _finish_interrupted_rewrites(self) -> None:
        for manifest_path in storage.glob_paths(
            self.spark, f"{self.path}.rewrites/*/*/pending.json"
        ):
            finished_marker = posixpath.join(
                posixpath.dirname(manifest_path), "finished.json"
            )
            if not storage.exists(self.spark, finished_marker):
                self._publish(storage.read_json(self.spark, manifest_path))
                storage.write_json(self.spark, finished_marker, True)
