"""Salted joins for skewed keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_ROWS_PER_SALT = 32


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    counted_in: str | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to distribute their rows across tasks.

    A key is hot if it alone would fill a shuffle partition, so there are no more hot keys than
    partitions. Their rows in `df` are salted by the `spread_by` columns, and their rows in `lookup_df` are
    replicated once per salt. The result matches an unsalted join. Unless `lookup_df` is small enough to
    broadcast, the keys of `df` are counted first, so `df` should be materialized or cheap to recompute.
    If `lookup_df` is a table that already has those counts, pass their column name as `counted_in`.

    Spark's size estimates ignore the rows that `explode` adds. Set `exploded` to prevent `df` from being broadcast.
    """
    counts_df = (
        lookup_df.withColumn("_rows", F.col(counted_in))
        if counted_in
        else df.withColumn("_rows", F.lit(1))
    )
    can_broadcast = _fits_broadcast(lookup_df)
    num_salts = None if can_broadcast else _estimate_salt_counts(counts_df, keys)
    if exploded:
        lookup_df = lookup_df.hint("broadcast" if can_broadcast else "merge")
    if num_salts is None:
        return df.join(lookup_df, list(keys), how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(*spread_by, F.spark_partition_id()), num_salts)
    )
    # Cast the join keys to matching types, since equal values of different types hash differently.
    cast_df = lookup_df.withColumns(
        {key: F.col(key).cast(dict(df.dtypes)[key]) for key in keys}
    )
    replicated_df = cast_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    """Check the estimated size against the session's auto-broadcast threshold, as the planner does."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt count, rounded up to a power of two, or None if no key is hot."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = df.agg(F.sum("_rows")).first()[0] or 0
    rows_per_salt = max(total_rows // (2 * num_partitions), _MIN_ROWS_PER_SALT)
    if total_rows <= 2 * rows_per_salt:
        return None

    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    hot_keys = defaultdict(list)
    for key_hash, count in (
        df.groupBy(F.expr(hash_sql))
        .agg(F.sum("_rows").alias("n"))
        .filter(f"n > {2 * rows_per_salt}")
        .collect()
    ):
        hot_keys[2 ** (count // rows_per_salt).bit_length()].append(f"{key_hash}L")
    cases = " ".join(
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {num_salts}"
        for num_salts, hashes in hot_keys.items()
    )
    return F.expr(f"CASE {cases} ELSE 1 END") if cases else None
