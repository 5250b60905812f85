"""Parse bodies in the JVM, with a side output for the rare "extreme" bodies that exceed Spark's parser limits.

The main pass has no Python UDFs in its plan. It filters out extreme bodies and records whether there were any
in an Observation. A second pass reads them only if needed, and jobs process them as one extra small batch.

A parsed row has the delivery's columns except `body`, plus `body_sha256`, `is_blank` and `document`, a
VARIANT that is null unless the body is valid JSON. For an extreme body, the document is pruned to fit Spark's
limits and `extreme_payload` holds the full text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hearthfeed.functions.json_text import (
    allow_duplicate_keys,
    is_extreme,
    parse_strict,
    reparse_extreme,
    to_canonical_json,
)
from hearthfeed.functions.text import is_blank_sql
from hearthfeed.operators.rows import union_by_name, with_column_once
from hearthfeed.workspace import materialize

T = TypeVar("T")
Transform = Callable[[DataFrame], DataFrame]

# Each `received_at` hashes to one bit in each of ten 64-bit words. ORed over the side output rows, these form a
# Bloom filter. The false positive rate is about 1 in 400 for 50 rows and increases with the row count.
_TIMESTAMP_BLOOM_BITS = [
    f"shiftleft(1L, int(shiftright(xxhash64(received_at), {6 * word_index}) & 63))"
    for word_index in range(10)
]


@dataclass(frozen=True)
class SideOutput:
    """Splits `rows` into a main and a side output by the boolean column named in `is_rare`. Requires `received_at`."""

    rows: DataFrame
    is_rare: str
    _seen: Observation = field(default_factory=Observation)

    def ordinary(self) -> DataFrame:
        """Return the main output. Call only once; the first action on the result must evaluate every row."""
        rare_micros = F.when(F.col(self.is_rare), F.unix_micros("received_at"))
        bloom_words = [
            F.expr(f"bit_or(if({self.is_rare}, {bit}, 0L)) AS word{i}")
            for i, bit in enumerate(_TIMESTAMP_BLOOM_BITS)
        ]
        observed_df = self.rows.observe(
            self._seen,
            F.min(rare_micros).alias("first"),
            F.max(rare_micros).alias("last"),
            *bloom_words,
        )
        return observed_df.filter(~F.col(self.is_rare)).drop(self.is_rare)

    def rare(self) -> DataFrame | None:
        """Return the side output, or None if it is empty. Call after an action has run on `ordinary()`.

        Only the observed time range is rescanned, and only rows that match the Bloom filter are evaluated.
        """
        rare_df = self.rows.filter(self.is_rare).drop(self.is_rare)
        try:
            min_micros, max_micros, *bloom_words = self._seen.get.values()
        except Py4JJavaError:
            # Spark discards a stage's observed metrics if the stage produced no rows.
            return None if rare_df.isEmpty() else rare_df
        if min_micros is None:
            return None
        bloom_predicate = " AND ".join(
            f"({bit} & {word}L) != 0"
            for bit, word in zip(_TIMESTAMP_BLOOM_BITS, bloom_words, strict=True)
        )
        return rare_df.filter(
            f"received_at BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros}) AND {bloom_predicate}"
        )


def with_parsed_documents(deliveries: DataFrame) -> DataFrame:
    """Add `body_sha256`, the `document` parsed by Spark, and the `is_extreme` flag to `deliveries`."""
    allow_duplicate_keys(deliveries.sparkSession)
    hashed_df = deliveries.withColumn("body_sha256", F.sha2("body", 256))
    parsed_df = with_column_once(
        hashed_df, "document", parse_strict("body", "body_sha256")
    )
    return parsed_df.withColumn("is_extreme", is_extreme("body", "document"))


def apply_to_parsed_bodies(
    deliveries: DataFrame, action: Callable[[DataFrame], T]
) -> list[T]:
    """Call `action` on the parsed main output, then on the extreme bodies if there are any.

    The first Spark action that `action` triggers must evaluate its entire input, as a write does.
    """
    splitter = SideOutput(
        with_parsed_documents(deliveries).withColumn(
            "is_blank", F.expr(is_blank_sql("body"))
        ),
        "is_extreme",
    )
    results = [
        action(
            splitter.ordinary()
            .withColumn("extreme_payload", F.expr("string(NULL)"))
            .drop("body")
        )
    ]
    if (extreme_df := splitter.rare()) is not None:
        reparsed_df = with_column_once(
            extreme_df.drop("document"), "_texts", reparse_extreme("body")
        )
        pruned_df = with_column_once(
            reparsed_df, "document", F.try_parse_json("_texts.pruned")
        )
        results.append(
            action(
                pruned_df.withColumn("extreme_payload", F.col("_texts.stored")).drop(
                    "body", "_texts"
                )
            )
        )
    return results


def map_reduce_parsed_bodies(
    deliveries: DataFrame, map_fn: Transform, reduce_fn: Transform = lambda df: df
) -> DataFrame:
    """Materialize `reduce_fn(map_fn(parsed bodies))` in a scratch table.

    `map_fn` must process each body independently. `reduce_fn` must be safe to reapply to its own output, like deduplication.
    """
    main_result, *side_results = apply_to_parsed_bodies(
        deliveries, lambda parsed: materialize(reduce_fn(map_fn(parsed)))
    )
    return (
        reduce_fn(union_by_name([main_result, *side_results]))
        if side_results
        else main_result
    )


def payload() -> Column:
    """Return the JSON text stored in the event log for a parsed body."""
    extreme_payload = F.expr("nullif(extreme_payload, 'null')")
    return (
        F.when(F.isnull("extreme_payload"), to_canonical_json("document"))
        .otherwise(extreme_payload)
        .alias("payload")
    )
