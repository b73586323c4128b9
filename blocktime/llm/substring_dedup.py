"""Removal of every long string that has occurred before, found with suffix arrays.

No task can hold a suffix array of the corpus, so the corpus is divided by content instead:

1. Texts are cut into pieces such that equal windows lie in pieces with the same anchor.
2. The anchors alone are shuffled. A piece whose anchor occurs once cannot hold a repeat.
3. The other pieces are shuffled by anchor. For each block of them a task builds a suffix array by
   two-stage sorting. Neighbours that share a window's length start equal windows, and all but the
   earliest of those are repeats.
4. The repeats go back to their documents and are cut out.

Hashes only route the pieces; what repeats is decided on the bytes. Two things keep blocks small.
Identical pieces are reduced to their earliest before the shuffle. And the pieces of a crowded
anchor, such as that of a common line in many surroundings, are split into single windows, each
routed by its own hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, struct, when

from blocktime.llm.arrays import (
    to_binary_array,
    iter_chunks,
    flatten_to_bytes,
    is_run_start,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from blocktime.llm.corpus import (
    MAX_BROADCAST_BYTES,
    materialise_to_parquet,
    text_or_empty,
)
from blocktime.llm.minimizers import MIN_WINDOW_BYTES, HashedTexts
from blocktime.llm.suffix_array import build_lcp_array, build_suffix_array
from blocktime.operators.frames import broadcast_if_small

# One distinct piece in so many, picked by its hash, is counted to find the crowded anchors.
_WITNESS_SAMPLE_INTERVAL = 128
_HASH_CHUNK_BYTES = 64 * 1024
_COMBINE_BUFFER_BYTES = 16 * 1024 * 1024
_PIECES_PER_BLOCK = 2048

_ANCHORS_SCHEMA = "anchor long, doc_id long, salt int, witness long, repeats boolean"
# A row without a piece is a range of bytes that is already known to be a repeat.
_RANGES_SCHEMA = (
    "route int, doc_id long, version int, start long, stop long, piece binary"
)
_POSITION_COLUMNS = ["doc_id", "version", "start"]
_DUPLICATES_SCHEMA = "doc_id long, version int, start long, stop long"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>,"
    " kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, crowded_from: int = 2048
) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts earlier.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document. Strings are judged
    on the input and may overlap. For each row of ``docs``, whatever other columns it has, the
    result has ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as half-open
    byte ranges, and the ``kept`` bytes, in which a character may have been cut.

    A null text is empty. Rows with the same id and text are one document and get the same result;
    different texts of one id are ordered by their hashes. A row without an id has no place in the
    order and stays whole. An anchor counts as crowded from about ``crowded_from`` distinct pieces,
    which affects only the division of the work.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"window must be at least {MIN_WINDOW_BYTES} bytes")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))

    def with_texts(by_document: DataFrame) -> DataFrame:
        """Both uses are the same left join, so they share one shuffle of the texts."""
        return texts.join(by_document, "doc_id", "left").withColumn(
            "version", F.hash("text")
        )

    # Where a row is sent depends on its batch, so a retried task must form the same batches.
    ranges = with_texts(_find_shared_anchors(texts, window, crowded_from))
    ranges = ranges.sortWithinPartitions("doc_id", "version")
    ranges = ranges.mapInArrow(partial(_combine_pieces, window), _RANGES_SCHEMA)
    blocks = ranges.repartition("route").sortWithinPartitions("route")
    repeats = blocks.mapInArrow(
        partial(_find_duplicate_spans, window), _DUPLICATES_SCHEMA
    )
    spans = collect_set(struct("version", "start", "stop")).alias("repeats")
    return with_texts(repeats.groupBy("doc_id").agg(spans)).mapInArrow(
        _remove_duplicate_spans, _RESULT_SCHEMA
    )


def _find_shared_anchors(texts: DataFrame, window: int, crowded_from: int) -> DataFrame:
    """Per document, its anchors that occur more than once, as ``calm`` and ``crowded`` ones."""
    in_order = texts.filter("doc_id IS NOT NULL").sortWithinPartitions("doc_id", "text")
    anchors = in_order.mapInArrow(partial(_extract_anchors, window), _ANCHORS_SCHEMA)
    is_shared = col("repeats") | (
        count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    shared = anchors.withColumn("repeats", is_shared).filter("repeats")
    shared = materialise_to_parquet(
        shared.select("anchor", "doc_id", "witness"), "anchors"
    )

    witnesses = shared.filter("witness != 0").groupBy("anchor")
    crowded = witnesses.agg(
        (count_distinct("witness") * _WITNESS_SAMPLE_INTERVAL).alias("variants")
    )
    crowded = broadcast_if_small(
        crowded.filter(col("variants") >= crowded_from), MAX_BROADCAST_BYTES
    )
    is_calm = col("variants").isNull()
    return (
        shared.join(crowded, "anchor", "left")
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_calm, col("anchor"))).alias("calm"),
            collect_set(when(~is_calm, col("anchor"))).alias("crowded"),
        )
    )


def _extract_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A row per piece. Only a batch's first row of an anchor has salt 0 and meets other batches."""
    for batch in batches:
        parts = []
        for chunk in iter_chunks(batch["text"], _HASH_CHUNK_BYTES):
            hashed = HashedTexts(*flatten_to_bytes(batch["text"][chunk]), window)
            pieces = hashed.pieces()
            ids = batch["doc_id"][chunk].to_numpy()[pieces.owners]
            parts.append((pieces.anchors, ids, hashed.digests(pieces), pieces.recurs))
        columns = list(map(np.concatenate, zip(*parts)))
        order = np.argsort(columns[0])
        anchors, ids, digests, recurs = (column[order] for column in columns)
        is_first = is_run_start(anchors)
        yield pa.record_batch(
            {
                "anchor": anchors,
                "doc_id": ids,
                "salt": np.where(is_first, 0, np.arange(len(anchors), dtype=np.int32)),
                "witness": np.where(
                    digests % _WITNESS_SAMPLE_INTERVAL == 0, digests, 0
                ),
                "repeats": recurs | ~is_first | ~np.roll(is_first, -1),
            }
        )


def _combine_pieces(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for pieces in _extract_shared_pieces(window, batches):
        held.append(pieces)
        size += pieces.nbytes
        if size >= _COMBINE_BUFFER_BYTES:
            yield from _deduplicate_pieces(pa.concat_batches(held))
            held, size = [], 0
    if held:
        yield from _deduplicate_pieces(pa.concat_batches(held))


def _extract_shared_pieces(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The pieces of calm anchors, and the single windows of crowded ones."""
    for batch in batches:
        batch = batch.filter(batch["calm"].is_valid())
        for chunk in iter_chunks(batch["text"], _HASH_CHUNK_BYTES):
            docs = batch[chunk]
            data, offsets = flatten_to_bytes(docs["text"])
            hashed, content = HashedTexts(data, offsets, window), data.tobytes()
            pieces = hashed.pieces()
            calm, crowded = (
                pieces.select(
                    np.asarray(pc.is_in(pieces.anchors, docs[name].flatten()))
                )
                for name in ("calm", "crowded")
            )
            routed = [(calm, calm.anchors)]
            if len(crowded.starts):
                singles = crowded.split(1)
                routed.append((singles, hashed.digests(singles)))
            for (owners, starts, windows, *_), routes in routed:
                stops = starts + windows + window - 1
                cut = [
                    content[start:stop]
                    for start, stop in zip(starts.tolist(), stops.tolist())
                ]
                yield pa.record_batch(
                    {
                        "route": routes.astype(np.int32),
                        "doc_id": docs["doc_id"].take(owners),
                        "version": docs["version"].take(owners),
                        "start": starts - offsets[owners],
                        "stop": stops - offsets[owners],
                        "piece": pa.array(cut, pa.binary()),
                    }
                )


def _deduplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The earliest of each set of identical pieces, and the others as known repeats."""
    keys = [
        pieces["piece"].dictionary_encode().indices.to_numpy(),
        *_columns_to_numpy(pieces, _POSITION_COLUMNS),
    ]
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    is_earliest = is_run_start(keys[0])
    later = pieces.take(order[is_run_start(*keys) & ~is_earliest])
    columns = dict(zip(later.schema.names, later.columns))
    columns["route"] = later["doc_id"].cast(pa.int32(), safe=False)
    columns["piece"] = pa.nulls(len(later), later["piece"].type)
    return pieces.take(order[is_earliest]), pa.record_batch(columns)


def _find_duplicate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Work through ranges that are sorted by route, in blocks of whole routes."""
    fields = [*_POSITION_COLUMNS, "stop"]
    unfinished = []
    for batch in batches:
        yield batch.filter(batch["piece"].is_null()).select(fields)
        batch = batch.filter(batch["piece"].is_valid())
        for first in range(0, len(batch), _PIECES_PER_BLOCK):
            block = pa.concat_batches(
                [*unfinished, batch.slice(first, _PIECES_PER_BLOCK)]
            )
            last_route = find_run_starts(block["route"].to_numpy())[-1]
            earliest, later = _deduplicate_pieces(block[last_route:])
            unfinished = [earliest]
            yield later.select(fields)
            if last_route:
                yield _find_duplicates_in_block(block[:last_route], window)
    for block in unfinished:
        yield _find_duplicates_in_block(block, window)


def _find_duplicates_in_block(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """The windows of some pieces that are equal to an earlier one among them."""
    block = block.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    ids, versions, starts, stops = _columns_to_numpy(
        block, [*_POSITION_COLUMNS, "stop"]
    )
    # Each piece ends in a mark of its own, so that no comparison runs far beyond it.
    numbers = pa.array(np.arange(len(block))).cast(pa.string()).cast(pa.binary())
    marked = pc.binary_join_element_wise(
        block["piece"].cast(pa.binary()), numbers, b"\xff"
    )
    text, offsets = flatten_to_bytes(marked)

    suffixes = build_suffix_array(text)
    classes = np.cumsum(build_lcp_array(text, suffixes) < window)

    # A place is the rank of the document in the block, followed by 32 bits for the byte in it.
    opens_document = is_run_start(ids, versions)
    lengths = np.diff(offsets)
    documents = np.cumsum(opens_document) - 1 << 32
    places = np.repeat(documents + starts - offsets[:-1], lengths) + np.arange(
        len(text)
    )
    is_window = (places <= np.repeat(documents + stops - window, lengths))[suffixes]
    places = places[suffixes[is_window]]
    firsts = find_run_starts(classes[is_window])
    earliest = np.repeat(
        np.minimum.reduceat(places, firsts), np.diff(firsts, append=len(places))
    )

    repeated = np.sort(places[places > earliest])
    firsts = find_run_starts(repeated - np.arange(len(repeated)))
    ranks, first_bytes = np.divmod(repeated[firsts], 1 << 32)
    rows = np.flatnonzero(opens_document)[ranks]
    ends = first_bytes + np.diff(firsts, append=len(repeated)) + window - 1
    return pa.record_batch(
        [ids[rows], versions[rows], first_bytes, ends], [*_POSITION_COLUMNS, "stop"]
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
    ):
        data, offsets = flatten_to_bytes(docs["text"])
        owners, starts, stops = _merge_duplicate_spans(docs, offsets)
        borders = np.concatenate(
            ([0], np.column_stack((starts, stops)).ravel(), [len(data)])
        )
        stays = np.repeat(np.arange(len(borders) - 1) % 2 == 0, np.diff(borders))
        removed = np.bincount(owners, stops - starts, len(docs)).astype(np.int64)
        ends = [starts - offsets[owners], stops - offsets[owners]]
        spans = pa.StructArray.from_arrays(ends, ["start", "stop"])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": removed,
                "spans": to_list_array(spans, np.bincount(owners, minlength=len(docs))),
                "kept": to_binary_array(
                    data[stays], offsets - lengths_to_offsets(removed)
                ),
            }
        )


def _merge_duplicate_spans(
    docs: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The row, start and stop of each maximal removed run, counted in the texts laid end to end."""
    versions, starts, stops = (
        field.to_numpy() for field in docs["repeats"].flatten().flatten()
    )
    owners = pc.list_parent_indices(docs["repeats"]).to_numpy()
    starts = starts + offsets[owners]
    stops = stops + offsets[owners]
    own = np.flatnonzero(versions == docs["version"].to_numpy()[owners])
    own = own[np.argsort(starts[own])]
    owners = owners[own]
    starts = starts[own]
    reach = np.maximum.accumulate(stops[own])
    opens_run = is_run_start(owners) | (starts > np.roll(reach, 1))
    return owners[opens_run], starts[opens_run], reach[np.roll(opens_run, -1)]


def _columns_to_numpy(batch: pa.RecordBatch, names: Iterable[str]) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in names]
