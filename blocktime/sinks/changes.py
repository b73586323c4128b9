"""Keyed merge-on-read tables that a stream upserts into by writing only each micro-batch's rows.

Each batch is written to its own directory, and readers deduplicate to the latest row per key. To
limit the directory count, every ``fan_in`` directories are compacted into one at the next level and
then reused. Each row is written once per level, and the number of levels is logarithmic in the
number of batches.

Compacted rows stay readable until their directory is reused. They never override a later row, so
the table remains correct after a failure at any point or a replayed batch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blocktime import storage
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.ordering import get_latest_per_key
from blocktime.schemas import to_ddl


@dataclass(frozen=True)
class ChangeLog:
    """A table at ``path`` that exposes the latest row per key according to ``order``.

    Files are sorted by ``sort_by`` (default: the keys) to enable data skipping on those columns.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    order: Sequence[str]
    sort_by: Sequence[str] = ()
    fan_in: int = 16

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key. ``key_filter`` may drop entire keys before the shuffle."""
        return get_latest_per_key(
            key_filter(self._scan(self.path)), self.keys, self.order
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of a micro-batch. Batch IDs must be consecutive, starting at 0."""
        level, df = 0, df.select(*self.columns)
        while True:
            batch_id, slot = divmod(batch_id, self.fan_in)
            level_dir = f"{self.path}/level={level}"
            latest = get_latest_per_key(df, self.keys, self.order)
            writer = latest.sortWithinPartitions(*(self.sort_by or self.keys)).write
            writer.parquet(f"{level_dir}/slot={slot}", mode="overwrite")
            if slot < self.fan_in - 1:
                return
            level, df = level + 1, self._scan(level_dir)

    def _scan(self, path: str) -> DataFrame:
        if not storage.exists(self.spark, path):
            return create_local_dataframe(self.spark, [], to_ddl(self.columns))
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .parquet(path)
            .select(*self.columns)
        )
