"""Build word shingle sets and count the shingles that are exclusive to each text.

Each shingle is represented by a 52-bit hash, called its token. For two texts of a thousand words each,
the probability of a hash collision is about one in a billion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.frames import Batches
from hearthfeed.llm.spans import (
    MAX_SLICE_TEXTS,
    ROLLING_HASH_BASE,
    sizes_to_offsets,
    mix64,
    iter_text_slices,
    find_word_spans,
)

# The remaining high bits hold the text's index in its slice, so a single sort orders every set in the slice.
_TOKEN_BITS = 64 - (MAX_SLICE_TEXTS - 1).bit_length()
_TOKENS_PER_BUCKET = 2**20
_SHARED_TOKEN_MARKER = 0
_PACKED_SCHEMA = "bucket int, left array<long>, right array<long>"


def shingle_tokens(text: Column, width: int) -> Column:
    """Return the distinct shingle tokens of a binary text column, in ascending order.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a text with no
    words yields none.
    """

    @F.arrow_udf("array<long>")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _build_token_sets(text_slice, width)
                for text_slice in iter_text_slices(texts)
            ]
        )

    return tokens(text)


def shingle_count(text: Column, width: int) -> Column:
    """Return the size of `shingle_tokens` without transferring the tokens to the JVM."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        sizes = [
            _build_token_sets(text_slice, width).value_lengths()
            for text_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays(sizes).cast(pa.int64())

    return count(text)


def count_exclusive_tokens(
    texts: DataFrame, width: int, sample_fraction: float, total_tokens: int
) -> DataFrame:
    """Compute a lower bound on the tokens exclusive to each key of (`key`, `text`) rows, as (`key`, `private`).

    Only tokens in the lowest `sample_fraction` of the hash range are counted, and the count is exact within
    that range. Tokens are deduplicated per batch and shuffled as one packed row per batch and bucket, so
    neither duplicate texts nor common passages skew a bucket. Keys with no exclusive token in the range
    are omitted.
    """
    num_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        int(total_tokens * sample_fraction) // _TOKENS_PER_BUCKET,
    )
    hash_cutoff = int(sample_fraction * 2**_TOKEN_BITS)

    def bucket_tokens(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            sampled_tokens, sizes = [], []
            for token_sets in (
                _build_token_sets(text_slice, width)
                for text_slice in iter_text_slices(batch["text"])
            ):
                in_range = token_sets.values.to_numpy() < hash_cutoff
                sampled_tokens.append(token_sets.values.to_numpy()[in_range])
                sizes.append(
                    np.diff(sizes_to_offsets(in_range)[token_sets.offsets.to_numpy()])
                )
            keys = np.repeat(batch["key"].to_numpy(), np.concatenate(sizes))
            tokens, keys = _find_token_owners(np.concatenate(sampled_tokens), keys)
            yield _pack_pairs(tokens % num_buckets, tokens, keys)

    def count_per_bucket(batches: Batches) -> Batches:
        _, keys = _find_token_owners(*_unpack_pairs(batches))
        keys, counts = np.unique(keys[keys != _SHARED_TOKEN_MARKER], return_counts=True)
        yield _pack_pairs(keys % num_buckets, keys, counts)

    def sum_by_key(batches: Batches) -> Batches:
        keys, counts = _unpack_pairs(batches)
        keys, key_idx = np.unique(keys, return_inverse=True)
        yield pa.record_batch(
            {"key": keys, "private": np.bincount(key_idx, counts).astype(np.int64)}
        )

    bucketed = (
        texts.select("key", "text")
        .mapInArrow(bucket_tokens, _PACKED_SCHEMA)
        .repartitionById(num_buckets, "bucket")
    )
    partial_counts = bucketed.mapInArrow(
        count_per_bucket, _PACKED_SCHEMA
    ).repartitionById(num_buckets, "bucket")
    return partial_counts.mapInArrow(sum_by_key, "key long, private long")


def _pack_pairs(
    bucket_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Pack integer pairs into one row per bucket, preserving their order so that runs of one key compress well."""
    sort_idx = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    distinct_buckets, counts = np.unique(bucket_ids, return_counts=True)
    list_arrays = [
        pa.ListArray.from_arrays(sizes_to_offsets(counts), column[sort_idx])
        for column in (left, right)
    ]
    return pa.record_batch(
        [distinct_buckets.astype(np.int32), *list_arrays], ["bucket", "left", "right"]
    )


def _unpack_pairs(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    parts = [
        [batch[name].flatten().to_numpy() for name in ("left", "right")]
        for batch in batches
    ]
    left, right = map(
        np.concatenate, zip(np.empty((2, 0), np.int64), *parts, strict=True)
    )
    return left, right


def _find_token_owners(
    tokens: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate tokens in input order, pairing each with its only key, or `_SHARED_TOKEN_MARKER` if it has several."""
    sort_idx = np.argsort(tokens)
    run_starts = np.flatnonzero(np.diff(tokens[sort_idx], prepend=-1))
    keys_by_token = keys[sort_idx]
    is_exclusive = np.minimum.reduceat(
        keys_by_token, run_starts
    ) == np.maximum.reduceat(keys_by_token, run_starts)
    owner_keys = keys.copy()
    keep_mask = np.zeros(len(tokens), bool)
    owner_keys[sort_idx[run_starts[~is_exclusive]]] = _SHARED_TOKEN_MARKER
    keep_mask[sort_idx[run_starts]] = True
    return tokens[keep_mask], owner_keys[keep_mask]


def _build_token_sets(texts: list[bytes], width: int) -> pa.ListArray:
    words = find_word_spans([text.lower() for text in texts])
    word_hashes = words.hashes()
    remaining = words.remaining()
    rolling_hashes = word_hashes.copy()
    for step in range(1, width):
        rolling_hashes *= ROLLING_HASH_BASE
        rolling_hashes[:-step] += word_hashes[step:] * (remaining[:-step] > step)
    is_shingle_start = remaining >= width
    is_shingle_start[words.bounds[:-1][np.diff(words.bounds) > 0]] = True

    packed = (words.owners().astype(np.uint64) << _TOKEN_BITS) | (
        mix64(rolling_hashes) >> (64 - _TOKEN_BITS)
    )
    packed = np.sort(packed[is_shingle_start])
    packed = np.delete(packed, np.flatnonzero(packed[1:] == packed[:-1]))
    offsets = np.searchsorted(
        packed >> _TOKEN_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    return pa.ListArray.from_arrays(
        offsets, (packed & (2**_TOKEN_BITS - 1)).view(np.int64)
    )
