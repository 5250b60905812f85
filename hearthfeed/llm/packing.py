"""Pack documents into fixed-length training sequences using hierarchical best-fit bin packing.

Each partition tokenizes and packs its own documents and closes the bins that are nearly full. The
underfull bins of several partitions then become the items of another best-fit pass, repeating up to a single
root. Token ids are written once; only bin ids and fill levels are shuffled between tree levels.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.encoding import make_encoder_factory
from hearthfeed.llm.frames import Batches, coalesce_batches, split_by_label, written
from hearthfeed.llm.spans import sizes_to_offsets, concat_ranges

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TEXT_BYTES_PER_BATCH = 2**22
_BYTES_PER_FIT = 2**24
_PIECES_PER_FIT = 2**16


@dataclass(frozen=True)
class PackingConfig:
    """Sequences hold up to `capacity` tokens, and `end_id` is appended to every document.

    A bin is closed once its fill ratio reaches `nearly_full`. Each pass sends only its `max_open` emptiest bins
    up the tree and closes the rest as they are, which bounds the memory needed to merge `fan_in` nodes.
    """

    capacity: int = 4096
    end_id: int = 1
    nearly_full: float = 0.995
    fan_in: int = 16
    max_open: int = 4096

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be at least 1, and fan_in at least 2")


def pack_documents(
    docs: DataFrame, tokenizer_definition: str, config: PackingConfig | None = None
) -> DataFrame:
    """Return one row per packed piece: `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`.

    `tokenizer_definition` is the content of a tokenizer file. Only documents longer than a sequence are split, into
    full pieces and a remainder; `start` is the piece's token offset in its document. `ids` are little-endian unsigned
    32-bit integers. The pieces of a sequence are contiguous from offset 0.

    A null or empty text yields only the end id. Rows with null or duplicate ids are packed too.
    Pieces of equal length are placed in input order. Other columns are ignored. Empty input returns no rows.
    """
    config, get_encoder = config or PackingConfig(), make_encoder_factory(
        docs.sparkSession, tokenizer_definition
    )

    def pack_partition(batches: Batches) -> Batches:
        node_id = TaskContext.get().partitionId()
        piece_batches = (
            _split_into_pieces(
                batch["doc_id"], get_encoder().encode(batch["text"]), config
            )
            for batch in _split_batches_by_size(batches)
        )
        next_item_id = node_id << 36
        for pieces in coalesce_batches(piece_batches, _BYTES_PER_FIT, _PIECES_PER_FIT):
            placements = _pack_node(
                next_item_id + np.arange(len(pieces)),
                pieces["length"].to_numpy(),
                node_id,
                config,
            )
            next_item_id += len(pieces)
            yield pa.record_batch(
                dict(zip(pieces.column_names, pieces.columns, strict=True)) | placements
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = f"{_PIECES_SCHEMA}, bin long, offset long, fill long, is_open boolean, node long"
    pieces = written(texts.mapInArrow(pack_partition, schema))
    reassigned = _apply_bin_merges(
        pieces.filter("is_open"), _merge_open_bins(pieces, config)
    )
    columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        F.col("bin").alias("sequence_id"),
        "offset",
    )
    return (
        pieces.filter("NOT is_open")
        .select(*columns)
        .unionByName(reassigned.select(*columns))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, their `length`, and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    open_bins: list[tuple[int, int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        best_index = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, item)
        )
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets


def _split_batches_by_size(batches: Batches) -> Batches:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_by_label(batch, np.cumsum(sizes) // _TEXT_BYTES_PER_BATCH)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, config: PackingConfig
) -> pa.RecordBatch:
    doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(doc_lengths), config.end_id
    ).astype("<u4", copy=False)
    piece_counts = doc_lengths // config.capacity + 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    starts = piece_indices * config.capacity
    piece_lengths = np.minimum(doc_lengths[doc_indices] + 1 - starts, config.capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(4 * piece_lengths)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            ).cast(pa.binary()),
        }
    )


def _pack_node(
    item_ids: np.ndarray, sizes: np.ndarray, node_id: int, config: PackingConfig
) -> dict[str, np.ndarray]:
    """Run one best-fit pass at a tree node, returning each item's bin and offset and the bin's fill and open flag."""
    bins, offsets = best_fit_decreasing(sizes, config.capacity)
    fills = np.bincount(bins, sizes, len(item_ids)).astype(np.int64)
    underfull = np.flatnonzero(
        (fills > 0) & (fills < config.nearly_full * config.capacity)
    )
    open_bins = underfull[
        np.argsort(fills[underfull], kind="stable")[: config.max_open]
    ]
    return {
        "bin": item_ids[bins],
        "offset": offsets,
        "fill": fills[bins],
        "is_open": np.isin(bins, open_bins),
        "node": np.full(len(item_ids), node_id),
    }


def _merge_open_bins(pieces: DataFrame, config: PackingConfig) -> DataFrame:
    """Map each bin left open by its partition (`item`) to its final `bin` and its `offset` within that bin."""

    def merge_bins(group_key: tuple[pa.Scalar], bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("bin")
        item_ids = bins["bin"].to_numpy()
        return pa.table(
            {
                "item": item_ids,
                **_pack_node(
                    item_ids, bins["fill"].to_numpy(), group_key[0].as_py(), config
                ),
            }
        )

    levels, current_level = [], pieces
    max_node_id = pieces.agg(F.max("node")).first()[0] or 0
    while max_node_id or not levels:
        open_bins = current_level.filter("is_open AND offset = 0").selectExpr(
            "bin", "fill", f"node DIV {config.fan_in} AS node"
        )
        schema = (
            "item long, bin long, offset long, fill long, is_open boolean, node long"
        )
        current_level = written(
            open_bins.groupBy("node").applyInArrow(merge_bins, schema)
        )
        levels.append(current_level)
        max_node_id //= config.fan_in
    return reduce(lambda acc, level: _apply_bin_merges(level, acc), reversed(levels))


def _apply_bin_merges(placements: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap each row's bin and offset to the parent bin that its bin was merged into, if any."""
    bin_mapping = merges.selectExpr(
        "item AS bin", "bin AS outer_bin", "offset AS shift"
    )
    updated_columns = {
        "bin": F.coalesce("outer_bin", "bin"),
        "offset": F.col("offset") + F.zeroifnull("shift"),
    }
    return (
        placements.join(bin_mapping, "bin", "left")
        .withColumns(updated_columns)
        .drop("outer_bin", "shift")
    )
