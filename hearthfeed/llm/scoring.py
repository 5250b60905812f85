"""Score documents with a byte-level PPM model and a unigram word-frequency baseline.

Both models are tables that grow with the corpus, so neither is broadcast. Documents are hash-partitioned
into blocks. Each block pre-aggregates its n-gram and word counts, and later receives the model values for
only those keys. This avoids a row per byte or word, and limits even the most frequent n-gram to one row
per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.frames import Batches, map_groups, to_utf8_bytes, written
from hearthfeed.llm.ppm import (
    END,
    MAX_ORDER,
    extract_ngrams,
    compute_log10_probabilities,
)
from hearthfeed.llm.spans import iter_text_slices, find_word_spans

_BLOCK_BYTES = 2**26
_SLICE_BYTES = 2**21
_MAX_UNMERGED_KEYS = 2**21
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Occurrence `counts` per `key`. N-grams of this `order` have non-negative keys; words have negative keys."""

    counts: DataFrame
    order: int


def train_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train on all of `docs`, with contexts of up to `order` bytes. The counts can be saved as a regular table."""
    return _DocumentBlocks(docs, F.lit(True), order).model()


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score `docs` with a model trained on other texts. The output matches `train_and_score`, with all rows held out."""
    return _DocumentBlocks(docs, F.lit(False), model.order).scores(model)


def train_and_score(docs: DataFrame, learn_from: Column, order: int = 4) -> DataFrame:
    """Train on the rows where `learn_from` is true, and score all rows.

    A single pass collects both the training counts and the keys to look up for scoring.

    Each output row has `doc_id`, `held_out`, `score` (the PPM log10 probability of the text's bytes and end
    marker) and the corresponding code length in `bits_per_byte`. The baseline tokenizes a text into words
    plus one end marker, and reports `n_tokens`, `n_known` (those seen in training), `train_tokens` (the
    training total) and `base_score`: the sum of log10((c + 0.5) / (N + 0.5 (V + 1))), where c is the token's
    training count, N is the number of training tokens and V is the vocabulary size.

    ASCII letters are lowercased, null texts are treated as empty, and long texts are not truncated. Rows with
    null or duplicate ids are still counted and scored. Without training data, every byte has probability
    1/256. Other columns are ignored. Empty input returns no rows.
    """
    blocks = _DocumentBlocks(docs, learn_from, order)
    return blocks.scores(blocks.model())


class _DocumentBlocks:
    """Documents hash-partitioned into evenly sized blocks, with per-block key counts in `tallies`."""

    def __init__(self, docs: DataFrame, learn_from: Column, order: int):
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        total_bytes = (
            docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0] or 1
        )
        self.count = parallelism * math.ceil(total_bytes / _BLOCK_BYTES / parallelism)
        self.docs = docs.select(
            F.pmod(F.hash("doc_id", "text"), F.lit(self.count)).alias("block"),
            F.col("doc_id").cast("long"),
            (~learn_from.eqNullSafe(True)).alias("held_out"),
            to_utf8_bytes("text").alias("text"),
        )

        def count_block_keys(batches: Batches) -> Batches:
            first_batch = next(batches)
            keys, counts = _merge_counts(
                part
                for source in ([first_batch], batches)
                for batch in source
                for part in _count_keys(batch, order)
            )
            block_ids = np.full(len(keys), first_batch["block"][0].as_py(), np.int32)
            yield pa.record_batch({"block": block_ids, "key": keys, "count": counts})

        self.tallies = written(
            map_groups(
                self._dealt(self.docs),
                "block",
                count_block_keys,
                "block int, key long, count long",
            )
        )
        self.order = order

    def model(self) -> LanguageModel:
        counts = (
            self.tallies.where("count > 0")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        return LanguageModel(written(counts), self.order)

    def scores(self, model: LanguageModel) -> DataFrame:
        order = model.order
        word_counts = model.counts.where("key < 0")
        train_tokens, vocab_size = word_counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        query_keys = self.tallies.select("key", F.lit(0).alias("count"))
        ngram_counts = written(
            model.counts.union(query_keys)
            .where("key >= 0")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        model_values = written(compute_log10_probabilities(ngram_counts, order)).union(
            word_counts.select("key", F.col("count").cast("double"))
        )
        block_values = self.tallies.select("block", "key").join(model_values, "key")
        packed_values = written(
            block_values.mapInArrow(
                _pack_by_block, "block int, keys array<long>, values array<double>"
            )
        )

        def score_batches(batches: Batches) -> Batches:
            lookup_parts, lookup = [], None
            for batch in batches:
                num_lookup_rows = batch["text"].null_count
                if lookup is None:
                    lookup_parts.append(
                        [
                            batch[name][:num_lookup_rows].flatten().to_numpy()
                            for name in ("keys", "values")
                        ]
                    )
                if num_lookup_rows < len(batch):
                    lookup = lookup or _KeyValueLookup(
                        *map(np.concatenate, zip(*lookup_parts, strict=True))
                    )
                    yield _score_block(
                        batch[num_lookup_rows:],
                        lookup,
                        order,
                        train_tokens + 0.5 * (vocab_size + 1),
                    )

        values_and_docs = self._dealt(
            packed_values.unionByName(self.docs, allowMissingColumns=True)
        )
        scored = map_groups(
            values_and_docs.sortWithinPartitions(F.isnotnull("text")),
            "block",
            score_batches,
            _SCORES_SCHEMA,
        )
        return scored.select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per block."""
        return df.repartitionById(self.count, "block")


class _KeyValueLookup:
    """Lookup table of a block's model values by key. Missing keys map to 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._index = pd.Index(keys)
        self._values = np.append(values, 0.0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._index.get_indexer(keys)]


def _extract_keys(
    texts: list[bytes], order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the token keys and the n-gram keys of `texts`, each paired with per-text offsets."""
    lowercased = [text.lower() for text in texts]
    tokens = find_word_spans([text + b" " + END for text in lowercased])
    return [
        (~(tokens.hashes() >> 1).view(np.int64), tokens.bounds),
        extract_ngrams(lowercased, order),
    ]


def _count_keys(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct keys and counts of each slice. Held-out texts contribute their keys with a count of 0."""
    for weight, mask in enumerate([batch["held_out"], pc.invert(batch["held_out"])]):
        for texts in iter_text_slices(batch["text"].filter(mask), _SLICE_BYTES):
            for keys, _ in _extract_keys(texts, order):
                distinct_keys, counts = np.unique(keys, return_counts=True)
                yield distinct_keys, counts * weight


def _merge_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key, merging incrementally to keep memory use close to the size of the result."""

    def sum_by_key(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer, strict=True))
        sort_idx = np.argsort(keys, kind="stable")
        keys = keys[sort_idx]
        run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[run_starts], np.add.reduceat(counts[sort_idx], run_starts)

    buffer, num_unmerged = [], 0
    for part in parts:
        buffer.append(part)
        num_unmerged += len(part[0])
        if num_unmerged > _MAX_UNMERGED_KEYS:
            buffer, num_unmerged = [sum_by_key(buffer)], 0
    return sum_by_key(buffer)


def _pack_by_block(batches: Batches) -> Batches:
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("block", use_threads=False)
            .aggregate([("key", "list"), ("value", "list")])
        )
        yield from grouped.rename_columns(
            {"key_list": "keys", "value_list": "values"}
        ).to_batches()


def _score_block(
    batch: pa.RecordBatch, lookup: _KeyValueLookup, order: int, smoothed_total: float
) -> pa.RecordBatch:
    parts = []
    for texts in iter_text_slices(batch["text"]):
        (token_keys, token_offsets), (ngram_keys, ngram_offsets) = _extract_keys(
            texts, order
        )
        counts = lookup.of(token_keys)
        metrics = {
            "n_bytes": np.diff(ngram_offsets),
            "n_tokens": np.diff(token_offsets),
            "n_known": np.add.reduceat(counts > 0, token_offsets[:-1], dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((counts + 0.5) / smoothed_total), token_offsets[:-1]
            ),
            "score": np.add.reduceat(lookup.of(ngram_keys), ngram_offsets[:-1]),
        }
        parts.append(pa.record_batch(metrics))
    return (
        pa.concat_batches(parts)
        .add_column(0, "held_out", batch["held_out"])
        .add_column(0, "doc_id", batch["doc_id"])
    )
