"""Deduplicate images and price points within their arrays to avoid a shuffle.

Array length is bounded by the request body size, regardless of the size of the dataset.
"""

from __future__ import annotations

from hearthfeed.functions.sql import let_sql
from hearthfeed.functions.times import truncate_to_millis_sql

# Roughly the square root of the maximum number of images that fit in a request body.
_BLOCK_SIZE = 512


def deduplicate_images_sql(images: str) -> str:
    """Deduplicate images on both id and position, returning structs with `entry_index` and `image`.

    Deduplication is greedy, so a dropped image does not reserve its id or position: (A,1) (A,2) (B,2) (C,1)
    yields (A,1) and (B,2). Entries without an id or position are dropped.
    """
    # Adding zero normalizes a position of -0 to 0.
    entry = "named_struct('entry_index', i, 'image', image, 'id', image.id, 'slot', image.position + 0)"
    indexed = f"transform({images}, (image, i) -> {entry})"
    valid_entries = (
        f"filter({indexed}, entry -> entry.id IS NOT NULL AND entry.slot IS NOT NULL)"
    )
    all_unique = "least(size(array_distinct(entries.id)), size(array_distinct(entries.slot))) = size(entries)"
    return let_sql(
        "entries",
        valid_entries,
        f"if({all_unique}, entries, {_greedy_dedup_sql('entries')})",
    )


def _greedy_dedup_sql(entries: str) -> str:
    """Deduplicate `entries` in blocks to avoid quadratic time on very large image arrays.

    Each block is checked against all previously kept entries by hashing; only entries within a block
    are compared pairwise.
    """
    unused_keys = "struct(array_except(block.id, kept.id) AS ids, array_except(block.slot, kept.slot) AS slots)"
    has_unused_keys = (
        "array_contains(free.ids, entry.id) AND array_contains(free.slots, entry.slot)"
    )
    candidates = let_sql(
        "free", unused_keys, f"filter(block, entry -> {has_unused_keys})"
    )

    empty = f"slice({entries}, 1, 0)"
    is_duplicate = (
        "array_contains(chosen.id, entry.id) OR array_contains(chosen.slot, entry.slot)"
    )
    deduped = f"aggregate({candidates}, {empty}, (chosen, entry) -> if({is_duplicate}, chosen, chosen || array(entry)))"

    merge_block = let_sql(
        "block", f"slice({entries}, start, {_BLOCK_SIZE})", f"kept || {deduped}"
    )
    return f"aggregate(sequence(1, size({entries}), {_BLOCK_SIZE}), {empty}, (kept, start) -> {merge_block})"


def deduplicate_price_points_sql(
    history: str, time_sql: str = "point.timestamp"
) -> str:
    """Keep the first price point per millisecond, returning `array<struct<timestamp, entry_index, value>>`.

    `time_sql` extracts the timestamp from an entry named `point`. Entries without a timestamp or value are dropped.
    """
    entry = f"named_struct('timestamp', {truncate_to_millis_sql(time_sql)}, 'entry_index', i, 'value', point.value)"
    indexed = f"transform({history}, (point, i) -> {entry})"
    ordered = f"sort_array(filter({indexed}, entry -> entry.timestamp IS NOT NULL AND entry.value IS NOT NULL))"
    deduped = "filter(entries, (entry, i) -> NOT (entry.timestamp <=> get(entries, i - 1).timestamp))"
    return let_sql("entries", ordered, deduped)
