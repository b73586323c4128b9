"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts the digests of its texts into a run. The partitions then exchange runs in the
rounds of a higher-radix binomial tree: those whose IDs differ in one digit form a merge group, and
each member receives one shard of the digests from every member and merges those runs. Every merge
keeps one record per text, with the smallest ID and the number of copies, after verifying that
equal digests also match on length and on a second, independent hash.

Since each member sends as much as it receives, no run outgrows a partition, and a text with
billions of copies takes one record per run. Only the records are shuffled, never the texts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from blocktime.llm.arrays import to_binary_array, flatten_to_bytes, find_run_starts
from blocktime.llm.corpus import (
    filter_by_row_keys,
    row_key,
    materialise_to_parquet,
    text_or_empty,
)

# Partitions with more rows than this are split across several logical workers.
ROWS_PER_WORKER = 500_000

_DIGEST_BYTES = 32
_RECORD_DTYPE = np.dtype(
    [
        ("digest", np.uint8, _DIGEST_BYTES),
        ("length", "<i8"),
        ("checksum", "<i8"),
        # The tie-break fields are big-endian and unsigned, so the record to keep sorts first bytewise.
        ("lacks_id", "u1"),
        ("ordered_id", ">u8"),
        ("row", ">u8"),
        ("copies", "<i8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)
_RUNS_SCHEMA = "worker long, run binary"
_FINGERPRINT_COLUMNS = ["digest", "length", "checksum"]
_GROUPS_SCHEMA = "digest binary, length long, checksum long, keep_id long, keep_row long, group_size long"


def find_exact_duplicates(docs: DataFrame, radix: int = 8) -> DataFrame:
    """For each row of ``docs``, identify the row to keep among those with the same text.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. The result has ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
    ``row_key``, regardless of other input columns. Exactly one row per group is kept, even if
    several share the smallest ID. Null IDs sort last. Each merge combines the runs of at most
    ``radix`` workers; 2 gives a plain binomial tree.
    """
    normalised_text = regexp_replace(
        text_or_empty(), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    normalised = docs.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        normalised_text.alias("text"),
    )
    fingerprints = normalised.select(
        "doc_id",
        "row_key",
        monotonically_increasing_id().alias("row"),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").cast("long").alias("length"),
        xxhash64("text").alias("checksum"),
    )
    fingerprints = materialise_to_parquet(fingerprints, "digests")
    return fingerprints.join(
        merge_digest_runs(fingerprints, radix), _FINGERPRINT_COLUMNS, "left"
    ).select(
        "doc_id",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (coalesce("keep_row", "row") == col("row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, radix: int = 8) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_by_row_keys(docs, find_exact_duplicates(docs, radix).filter("kept"))


def merge_digest_runs(fingerprints: DataFrame, radix: int) -> DataFrame:
    """Return the ID and ``row`` to keep, and the group size, for each duplicated text."""
    if radix < 2:
        raise ValueError("radix must be at least 2")
    num_partitions = max(fingerprints.rdd.getNumPartitions(), 1)
    workers_per_partition = max(
        math.ceil(fingerprints.count() / num_partitions / ROWS_PER_WORKER), 1
    )
    worker = (
        spark_partition_id().cast("long") * workers_per_partition
        + col("row") % workers_per_partition
    )
    group_sizes = plan_merge_group_sizes(num_partitions * workers_per_partition, radix)

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = _batch_to_records(batch)
            worker_ids = batch["worker"].to_numpy()
            for worker_id in np.unique(worker_ids):
                yield from _partition_run(
                    _sort_and_deduplicate(records[worker_ids == worker_id]),
                    worker_id,
                    group_sizes,
                    0,
                ).to_batches()

    def exchange_runs(runs: DataFrame, level: int) -> DataFrame:
        def merge_and_partition(received: pa.Table) -> pa.Table:
            return _partition_run(
                _merge_received_runs(received),
                received["worker"][0].as_py(),
                group_sizes,
                level,
            )

        return runs.groupBy("worker").applyInArrow(merge_and_partition, _RUNS_SCHEMA)

    runs = fingerprints.select(
        *_FINGERPRINT_COLUMNS, "doc_id", "row", worker.alias("worker")
    )
    runs = runs.mapInArrow(build_initial_runs, _RUNS_SCHEMA)
    for level in range(1, len(group_sizes)):
        runs = exchange_runs(runs, level)
    return runs.groupBy("worker").applyInArrow(_find_duplicate_groups, _GROUPS_SCHEMA)


def plan_merge_group_sizes(num_workers: int, radix: int) -> list[int]:
    """Return the number of workers that exchange runs with each other in each round."""
    sizes = []
    while num_workers > radix:
        sizes.append(radix)
        num_workers = math.ceil(num_workers / radix)
    return [*sizes, num_workers]


def _batch_to_records(batch: pa.RecordBatch) -> np.ndarray:
    records = np.ones(len(batch), _RECORD_DTYPE)
    records["digest"] = flatten_to_bytes(batch["digest"])[0].reshape(-1, _DIGEST_BYTES)
    for name in ("length", "checksum", "row"):
        records[name] = batch[name].to_numpy()
    records["lacks_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    records["ordered_id"] = (
        batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ _SIGN_BIT
    )
    return records


def _sort_and_deduplicate(records: np.ndarray) -> np.ndarray:
    """Return a sorted run with the record to keep for each text and its total number of copies.

    The stable sort for byte strings is a natural merge sort, so it merges concatenated runs.
    """
    records = np.sort(records.view(f"S{_RECORD_DTYPE.itemsize}"), kind="stable").view(
        _RECORD_DTYPE
    )
    digest_words = np.ascontiguousarray(records["digest"]).view(np.uint64).T
    group_starts = find_run_starts(
        *digest_words, records["length"], records["checksum"]
    )
    deduplicated = records[group_starts]
    deduplicated["copies"] = np.add.reduceat(records["copies"], group_starts)
    return deduplicated


def _merge_received_runs(received: pa.Table) -> np.ndarray:
    return _sort_and_deduplicate(
        np.frombuffer(b"".join(received["run"].to_pylist()), _RECORD_DTYPE)
    )


def _partition_run(
    run: np.ndarray, worker: int, group_sizes: list[int], level: int
) -> pa.Table:
    """Partition a run across the worker's merge group by this round's digit of each digest."""
    stride = math.prod(group_sizes[:level])
    group_size = group_sizes[level]
    digits = (
        np.ascontiguousarray(run["digest"][:, :8]).view(">u8").ravel()
        // stride
        % group_size
    )
    first_worker = worker - worker // stride % group_size * stride
    shards = [run[digits == digit].tobytes() for digit in range(group_size)]
    return pa.table(
        {"worker": first_worker + stride * np.arange(group_size), "run": shards}
    )


def _find_duplicate_groups(received: pa.Table) -> pa.Table:
    run = _merge_received_runs(received)
    run = run[run["copies"] > 1]
    keep_ids = (run["ordered_id"] ^ _SIGN_BIT).view(np.int64)
    offsets = np.arange(len(run) + 1) * _DIGEST_BYTES
    return pa.table(
        {
            "digest": to_binary_array(run["digest"].flatten(), offsets),
            "length": run["length"].copy(),
            "checksum": run["checksum"].copy(),
            "keep_id": pa.array(keep_ids, mask=run["lacks_id"] == 1),
            "keep_row": run["row"].astype(np.int64),
            "group_size": run["copies"].copy(),
        }
    )
