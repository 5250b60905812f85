"""Find near-duplicate documents by the exact Jaccard similarity of their word shingle sets.

Two documents match if the intersection of their sets is at least `percent` percent of the union. Identical
texts are compared once. Most texts have too many exclusive shingles to match any other text;
these are pruned first, and the rest are joined through a token-group matrix.

A null text or one without words matches nothing, and texts of any length are compared in full. Rows are
identified by id and text together, so different texts with the same id, or a null id, are distinct documents.
Empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.frames import (
    wrap_row,
    join_annotations,
    ensure_min_partitions,
    unwrap_row,
    to_utf8_bytes,
    written,
)
from hearthfeed.llm.shingles import (
    count_exclusive_tokens,
    shingle_count,
    shingle_tokens,
)
from hearthfeed.llm.token_groups import find_spanning_edges, find_similar_pairs
from hearthfeed.operators.graph import connected_components
from hearthfeed.operators.skew import join_skewed


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle `width` in words and the minimum Jaccard similarity, in `percent`, for a match."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    `component_id` is null only if all ids in the component are. Duplicate rows are kept; other columns are ignored.
    """
    grouped = _Corpus(docs, config or SimilarityConfig()).grouped()
    return grouped.select(
        "doc_id", "n_shingles", F.col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Ties break by hash; duplicate rows are kept once."""
    representatives = (
        _Corpus(docs, config or SimilarityConfig())
        .grouped()
        .filter("document = head.document")
        .select("document")
    )
    deduplicated = wrap_row(docs, document=_document_hash()).dropDuplicates(
        ["document"]
    )
    return unwrap_row(
        join_annotations(deduplicated, written(representatives.distinct()), "document")
    )


def find_near_duplicate_pairs(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Return `doc_a`, `doc_b` and `jaccard` for all matching pairs of distinct texts, using each text's smallest id.

    The output is quadratic in cluster size, which `find_near_duplicate_groups` avoids.
    """
    corpus = _Corpus(docs, config or SimilarityConfig())
    pairs = written(find_similar_pairs(corpus.sets, corpus.similarity.percent))
    for side, other_side in ("ab", "ba"):
        id_lookup = corpus.sets.selectExpr(f"key AS {side}", f"first AS first_{side}")
        pairs = join_skewed(pairs, id_lookup, [side], spread_by=[other_side])
    return pairs.selectExpr(
        "least(first_a, first_b).doc_id AS doc_a",
        "greatest(first_a, first_b).doc_id AS doc_b",
        "jaccard",
    )


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "document")


class _Corpus:
    """Holds a corpus's `rows` without their text, its distinct `texts`, and the token `sets` of match candidates."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self.similarity = config
        width, percent = config.width, config.percent
        key_columns = (
            "doc_id",
            _document_hash().alias("document"),
            F.xxhash64("text").alias("key"),
        )
        keyed = ensure_min_partitions(
            docs.select(*key_columns, to_utf8_bytes("text").alias("text"))
        )
        self.rows = written(
            keyed.withColumn("n_shingles", shingle_count(F.col("text"), width)).drop(
                "text"
            )
        )
        non_empty = self.rows.filter("n_shingles > 0")
        self.texts = non_empty.groupBy("key", "n_shingles").agg(
            F.min(_dedup_sort_key()).alias("first")
        )

        # Sampling twice the fraction of exclusive shingles that a match allows prunes nearly all non-matching texts.
        sample_fraction = min(2 * (100 - percent) / 100 + 0.02, 1)
        exclusive_counts = count_exclusive_tokens(
            keyed,
            width,
            sample_fraction,
            non_empty.agg(F.sum("n_shingles")).first()[0] or 0,
        )
        is_candidate = (
            f"100 * (n_shingles - zeroifnull(private)) >= {percent} * n_shingles"
        )
        candidates = written(
            self.texts.join(exclusive_counts, "key", "left")
            .filter(is_candidate)
            .select("first", "first.document")
        )
        candidate_texts = join_annotations(
            keyed, candidates, "document"
        ).dropDuplicates(["document"])
        self.sets = written(
            candidate_texts.select(
                "key", "first", shingle_tokens(F.col("text"), width).alias("tokens")
            )
        )

    def grouped(self) -> DataFrame:
        """Return each row with its group's representative in the `head` column."""
        edges = find_spanning_edges(self.sets, self.similarity.percent)
        components = connected_components(
            self.sets.select("key", "first"), "key", edges, head=F.min("first")
        )
        representatives = self.texts.join(
            components.select("key", "head"), "key", "left"
        )
        representatives = representatives.select(
            "key", F.coalesce("head", "first").alias("head")
        )
        joined = join_skewed(
            self.rows, representatives, ["key"], "left", spread_by=["document"]
        )
        return joined.withColumn("head", F.coalesce("head", _dedup_sort_key()))
