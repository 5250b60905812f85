"""Byte-level prediction by partial matching (PPM), with the context trie stored as a table.

An n-gram is a symbol and its preceding bytes, packed into one integer with the symbol in the lowest byte. Masking
the high bytes backs off to a shorter context, and shifting the symbol out gives the context's trie node.

A symbol is coded in the longest context in which it was observed. Each longer context first codes an escape,
weighted by its number of distinct symbols (method C of Moffat, 1990), and those symbols are excluded
from all shorter contexts. Below the empty context, the remaining symbols are uniformly distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthfeed.llm.frames import written
from hearthfeed.llm.spans import sizes_to_offsets
from hearthfeed.operators.skew import join_skewed

MAX_ORDER = 6
# Neither byte occurs in valid UTF-8. START pads the context before a text, and END is the end-of-text symbol.
START, END = b"\xff", b"\xfe"
_ALPHABET_SIZE = 256


def extract_ngrams(texts: Sequence[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for every byte and end-of-text symbol, and the offsets delimiting each text's n-grams."""
    data = b"".join([*(START * order + text + END for text in texts), bytes(7)])
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    starts = offsets[:-1] + order * np.arange(len(texts))
    text_windows = [
        windows[start : start + len(text) + 1]
        for start, text in zip(starts.tolist(), texts, strict=True)
    ]
    ngrams = np.concatenate(text_windows, dtype=np.uint64)
    ngrams >>= 8 * (7 - order)
    return ngrams.view(np.int64), offsets


def compute_log10_probabilities(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute the log10 probability (`value`) of each n-gram (`key`) from training `count`s, which may be 0."""
    suffixes = ngram_counts.select(
        "key", "count", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("depth")
    )
    suffixes = suffixes.withColumn(
        "edge", F.expr("key & (shiftleft(1L, 8 * (depth + 1)) - 1)")
    )
    edges = written(
        suffixes.filter("count > 0")
        .groupBy("depth", "edge")
        .agg(F.sum("count").alias("seen"))
    )

    # An n-gram seen in training is coded at full depth, so only unseen n-grams back off to shorter contexts.
    lookups = suffixes.filter(
        (F.col("count") == 0) | (F.col("depth") == order)
    ).withColumn("node", F.shiftright("edge", 8))
    lookups = written(
        join_skewed(lookups, edges, ["depth", "edge"], "left", spread_by=["key"])
    )
    lookups = join_skewed(
        lookups,
        _aggregate_context_stats(edges),
        ["depth", "node"],
        "left",
        spread_by=["key"],
    ).fillna(0)

    backoff_window = Window.partitionBy("key").orderBy(F.desc("depth"))
    longer_context = {
        name: F.lag(name, 1, 0).over(backoff_window)
        for name in ("seen", "symbols", "in_parent")
    }
    coding_steps = lookups.select(
        "key",
        "depth",
        "seen",
        "symbols",
        longer_context["seen"].alias("seen_deeper"),
        (F.col("symbols") - longer_context["symbols"]).alias("escapes"),
        (F.col("total") - longer_context["in_parent"]).alias("offered"),
    ).filter("seen_deeper = 0")
    probability = "CASE WHEN escapes = 0 THEN 1 ELSE if(seen > 0, seen, escapes) / (offered + escapes) END"
    uniform_divisor = f"if(depth = 0 AND seen = 0, {_ALPHABET_SIZE} - symbols, 1)"
    # Sum as decimals so that the result does not depend on aggregation order.
    return coding_steps.groupBy("key").agg(
        F.sum(
            F.expr(f"log10({probability} / {uniform_divisor})").cast("decimal(24, 18)")
        )
        .cast("double")
        .alias("value")
    )


def _aggregate_context_stats(edges: DataFrame) -> DataFrame:
    """Return each context's `total` count, its number of distinct `symbols`, and their count `in_parent`.

    The parent context is one byte shorter and contains all of its child's symbols, so exclusion is a subtraction.
    A node has at most 256 edges and an edge at most 256 extensions, so there are no hot keys.
    """
    parents = edges.selectExpr(
        "depth + 1 AS depth", "edge AS shorter", "seen AS in_parent"
    )
    children = edges.withColumn(
        "shorter", F.expr("edge & (shiftleft(1L, 8 * depth) - 1)")
    )
    return (
        children.join(parents, ["depth", "shorter"], "left")
        .groupBy("depth", F.shiftright("edge", 8).alias("node"))
        .agg(
            F.sum("seen").alias("total"),
            F.count("*").alias("symbols"),
            F.sum("in_parent").alias("in_parent"),
        )
    )
