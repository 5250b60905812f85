"""Sample the sources of a corpus to match target weights, with exact word counts.

A source whose word budget exceeds its size is repeated for as many full epochs as fit. For the remainder,
its documents are ordered by hash, a range-partitioned prefix sum of their sizes is computed, and the source is
cut off where that sum reaches the budget. Only ids, keys and sizes are sorted; texts are filtered by the cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.frames import (
    wrap_row,
    ensure_min_partitions,
    unwrap_row,
    with_prefix_sums,
    written,
)
from hearthfeed.llm.spans import WHITESPACE_CHARS
from hearthfeed.operators.skew import join_skewed


@dataclass(frozen=True)
class MixtureConfig:
    """The mix targets `volume` times the corpus word count, with at most `max_epochs` epochs per source."""

    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`) rows, assigning `weight_cycle` round-robin in code point order, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = with_prefix_sums(sources, [], ["unnamed", "source"], rank=F.lit(1))
    return ranked.select(
        "source",
        F.lit(list(weight_cycle))[
            (F.col("rank") % len(weight_cycle)).cast("int")
        ].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, its source's `source_size` and `target`, and words `taken`.

    The volume is allocated in proportion to the (`source`, `weight`) rows; any shortfall of a source is
    redistributed among the others. The words taken from a source sum to its rounded target.

    A null text has size 0. A null source is treated as a regular source, and a source without a positive weight
    contributes nothing. Rows with null or duplicate ids are included. The order depends only on the seed,
    ids and texts, so results are deterministic regardless of input partitioning. Other columns are ignored.
    Texts of any length are counted in full, and any of them may fall on the cutoff. Empty input returns no rows.
    """
    allocations = _allocate_epochs(docs, weights, config or MixtureConfig())
    return allocations.selectExpr(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "epochs * size + extra AS taken",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig | None = None
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row once per zero-based `epoch` that samples from it.

    The document at a source's cutoff is truncated after the last word taken. If that row has duplicates,
    the words are split evenly among them, rounded down. Rows without words are dropped.
    """
    config = config or MixtureConfig()
    words_per_sort_key = (
        _allocate_epochs(docs, weights, config)
        .groupBy("origin", "epochs", "draw", "size")
        .agg(F.floor(F.avg("extra")).cast("int").alias("words"))
    )
    first_partial_doc = F.min(F.struct("draw", "words")).alias("cut")
    cutoffs = written(
        words_per_sort_key.filter("words < size")
        .groupBy("origin", "epochs")
        .agg(first_partial_doc)
    )

    keyed = wrap_row(docs, origin=_source_join_key(), draw=_draw(config))
    is_at_cutoff = F.col("draw") == F.col("cut.draw")
    in_last_epoch = (F.col("draw") < F.col("cut.draw")) | (
        is_at_cutoff & (F.col("cut.words") > 0)
    )
    replicated = (
        join_skewed(keyed, cutoffs, ["origin"], spread_by=["draw"])
        .withColumn("copies", F.col("epochs").cast("int") + in_last_epoch.cast("int"))
        .filter(
            (F.col("copies") > 0) & F.col("row.text").rlike(f"[^{WHITESPACE_CHARS}]")
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    )
    words = F.split(
        "row.text",
        F.lit(f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"),
        F.col("cut.words") + 1,
    )
    truncated_text = F.array_join(F.slice(words, 1, F.col("cut.words")), "")
    text = F.when(
        is_at_cutoff & (F.col("epoch") == F.col("epochs")), truncated_text
    ).otherwise(F.col("row.text"))
    return unwrap_row(replicated, text=text, epoch=F.col("epoch"))


def _source_join_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _draw(config: MixtureConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "text")


def _allocate_epochs(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each row with its source's full `epochs` and the `extra` words it contributes to the last, partial epoch."""
    word_count = F.zeroifnull(
        F.regexp_count("text", F.lit(f"[^{WHITESPACE_CHARS}]+"))
    ).cast("long")
    texts = ensure_min_partitions(docs.select("doc_id", "source", "text"))
    doc_sizes = written(
        texts.select(
            "doc_id",
            _source_join_key().alias("origin"),
            _draw(config).alias("draw"),
            word_count.alias("size"),
        )
    )

    with_targets = join_skewed(
        doc_sizes,
        _compute_source_targets(doc_sizes, weights, config),
        ["origin"],
        spread_by=["draw"],
    )
    return (
        with_prefix_sums(
            with_targets, ["origin"], ["draw", "doc_id"], before=F.col("size")
        )
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", F.expr("budget DIV greatest(source_size, 1)"))
        .withColumn(
            "extra",
            F.expr("least(size, greatest(budget - epochs * source_size - before, 0))"),
        )
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until uncapped sources fill the volume."""
    source_weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = written(
        source_sizes.join(source_weights, "origin", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )

    max_words = F.col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * level
        remaining_words = F.sum("source_size") * float(config.volume) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                F.least(max_words, F.col("weight") * level).alias("target"),
            )
        level = next_level
