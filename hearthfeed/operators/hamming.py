"""Exact similarity self-join of 64-bit hashes within a small Hamming distance.

Split the bits into d + 1 bands. By the pigeonhole principle, two hashes that differ in at most d bits
match on at least one band, so only hashes in the same band bucket are compared. Oversized buckets are
split recursively on the bits that vary within them until all are small, however skewed the hashes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.sql import array_sql, let_sql
from hearthfeed.operators.rows import join_without_broadcast, union_by_name
from hearthfeed.workspace import materialize

_BUCKET_KEYS = ["mask", "masked"]


def find_similar_hashes(
    hashes: DataFrame, max_distance: int, max_bucket_size: int = 128
) -> DataFrame:
    """Return row pairs within `max_distance` as structs `a` and `b` with their `distance`, where `a.bits < b.bits`.

    `hashes` must be unique on its bigint column `bits`, and is scanned several times.
    `max_bucket_size` only affects performance: larger buckets are split, never truncated.
    """
    if max_bucket_size < 2**max_distance:
        raise ValueError(
            "a bucket this small may have too few varying bits to be split"
        )
    num_bands = max_distance + 1
    band_masks = (
        " | ".join(f"shiftleft(1L, {bit})" for bit in range(band, 64, num_bands))
        for band in range(num_bands)
    )
    masks_df = hashes.selectExpr(
        "struct(*) AS hash", f"{array_sql(band_masks)} AS masks"
    )
    bucketed_df = _assign_buckets(masks_df)
    small_buckets = []
    while True:
        oversized_df = materialize(
            bucketed_df.groupBy(_BUCKET_KEYS)
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(hash.bits) ^ bit_and(hash.bits) AS varying"),
            )
            .filter(F.col("size") > max_bucket_size)
            .selectExpr(
                *_BUCKET_KEYS,
                f"{_refine_masks_sql('mask', 'varying', num_bands)} AS masks",
            )
        )
        if oversized_df.isEmpty():
            return _compare_within_buckets(
                union_by_name([*small_buckets, bucketed_df]), max_distance
            )
        small_buckets.append(bucketed_df.join(oversized_df, _BUCKET_KEYS, "left_anti"))
        bucketed_df = materialize(
            _assign_buckets(bucketed_df.join(oversized_df, _BUCKET_KEYS)).distinct()
        )


def _refine_masks_sql(mask: str, varying_bits: str, num_bands: int) -> str:
    """Build SQL for `num_bands` masks, each extending `mask` with one band of the bits set in `varying_bits`."""
    positions_sql = (
        f"filter(sequence(0, 63), position -> getbit({varying_bits}, position) = 1)"
    )
    band_sql = f"filter(positions, (position, i) -> i % {num_bands} = part)"
    refined_mask_sql = f"aggregate({band_sql}, {mask}, (finer, position) -> finer | shiftleft(1L, position))"
    return let_sql(
        "positions",
        positions_sql,
        f"transform(sequence(0, {num_bands - 1}), part -> {refined_mask_sql})",
    )


def _assign_buckets(masks_df: DataFrame) -> DataFrame:
    return masks_df.selectExpr("hash", "explode(masks) AS mask").withColumn(
        "masked", F.expr("hash.bits & mask")
    )


def _compare_within_buckets(df: DataFrame, max_distance: int) -> DataFrame:
    pairs_df = join_without_broadcast(
        df.withColumnRenamed("hash", "a"),
        df.withColumnRenamed("hash", "b"),
        _BUCKET_KEYS,
    )
    distances_df = pairs_df.selectExpr(
        "a", "b", "bit_count(a.bits ^ b.bits) AS distance"
    )
    return distances_df.filter(
        f"a.bits < b.bits AND distance <= {max_distance}"
    ).distinct()
