"""Verify whether documents known to contain copied text are near duplicates of their source documents.

Only the given candidate pairs are compared; there is no similarity search. Shingles are first counted map-side,
so only the texts of similarly sized pairs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.frames import written
from hearthfeed.llm.near_duplicates import SimilarityConfig
from hearthfeed.llm.shingles import shingle_count, shingle_tokens
from hearthfeed.operators.membership import with_bloom_membership
from hearthfeed.operators.skew import join_skewed


def confirm_near_copies(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `key` of each document that meets the similarity threshold with one of its sources.

    `texts` has `key`, `doc_id` and `text` as bytes, and may contain duplicates. `candidates` has a document's `key` and
    `doc_id` and the id of a `source`. A null source matches nothing. If different texts share an id, the one with
    the smallest key is used as the source. Texts without words never match, and empty `candidates` returns no rows.
    """
    width, percent = config.width, config.percent
    candidate_texts = _prefilter_texts(texts, "doc_id", candidates, "source")
    sizes = written(
        candidate_texts.select(
            "key", "doc_id", shingle_count(F.col("text"), width).alias("size")
        ).distinct()
    )
    sources = sizes.groupBy(F.col("doc_id").alias("source")).agg(
        F.min("key").alias("other"), F.min_by("size", "key").alias("other_size")
    )
    with_sizes = join_skewed(candidates, sources, ["source"], spread_by=["key"]).join(
        sizes.select("key", "size"), "key"
    )
    size_filter = f"key != other AND size > 0 AND 100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
    pairs = written(
        with_sizes.filter(size_filter).selectExpr(
            "key", "other", "size + other_size AS total"
        )
    )

    paired_texts = _prefilter_texts(texts, "key", pairs, "other").dropDuplicates(
        ["key"]
    )
    token_sets = written(
        paired_texts.select("key", shingle_tokens(F.col("text"), width).alias("tokens"))
    )
    source_token_sets = token_sets.selectExpr("key AS other", "tokens AS other_tokens")
    with_tokens = join_skewed(
        pairs, source_token_sets, ["other"], spread_by=["key"]
    ).join(token_sets, "key")
    meets_threshold = f"{100 + percent}L * size(array_intersect(tokens, other_tokens)) >= {percent} * total"
    return with_tokens.filter(meets_threshold).select("key").distinct()


def _prefilter_texts(
    texts: DataFrame, key_col: str, pairs: DataFrame, other_col: str
) -> DataFrame:
    """Bloom-filter `texts` to rows whose `key_col` is in a pair, without a shuffle. False positives may remain."""
    pair_keys = pairs.select(F.explode(F.array(key_col, other_col)).alias(key_col))
    return with_bloom_membership(texts, pair_keys, key_col, "is_likely").filter(
        "is_likely"
    )
