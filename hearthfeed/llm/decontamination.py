"""Detect benchmark passages in training documents, and remove either the passages or the documents.

The hashes of the benchmark's word n-grams are broadcast as a set. Every window of every document is looked
up map-side, so only hits are shuffled, and those are then verified against the actual n-grams.
Everything runs in Spark SQL; no Python runs on the executors.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Matching
therefore ignores ASCII case, punctuation and line breaks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.frames import wrap_row, ensure_min_partitions, unwrap_row, written
from hearthfeed.operators.membership import with_bloom_membership
from hearthfeed.operators.rows import with_column_once
from hearthfeed.operators.skew import join_skewed

WINDOW_WORDS = 10
# About 64 MB per executor. Larger benchmarks are broadcast as a bounded-size Bloom filter instead.
# Its false positives add windows to verify but do not change the result.
MAX_BROADCAST_HASHES = 2**20

_WORD_PATTERN = r"[\p{Alnum}\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate `docs` with their benchmark overlap: `n_words`, `spans`, `n_hit`, `item_ids` and `contaminated`.

    `benchmark` must have `item_id` and `text`. Any `window` consecutive words of an item form an n-gram, and a
    shorter item is a single n-gram. A word is a hit if it is inside a matching n-gram. Spans are runs of hits, from
    `start` (zero-based) to `end` (exclusive). `item_ids` lists the items with a matching n-gram, in ascending order.

    Every row is returned, including duplicates and null ids, and each is checked on its own full text of any length.
    Null and empty texts have no words, and match nothing as benchmark items. Items that share an id are listed
    once; an item with a null id produces hits but is not listed. An empty benchmark flags nothing, and empty
    `docs` produce no rows. Other benchmark columns are ignored.
    """
    return unwrap_row(
        _with_hits(docs, benchmark, window),
        n_words=F.col("n_words"),
        n_hit=F.zeroifnull("n_hit"),
        spans=F.coalesce("spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.isnotnull("n_hit"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    tolerated_share: float = 0.0,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose fraction of contaminated words is at most `tolerated_share`.

    Edge cases are handled as in `find_contamination`, so texts with no words are kept.
    """
    is_within_threshold = F.isnull("n_hit") | (
        F.col("n_hit") <= tolerated_share * F.col("n_words")
    )
    return unwrap_row(_with_hits(docs, benchmark, window).filter(is_within_threshold))


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    replacement: str = "",
) -> DataFrame:
    """Replace each contaminated span of `text` with `replacement`, and add `n_hit`, the number of words removed.

    A span runs from the start of its first word to the end of its last word; all other text is preserved. The
    words on either side become adjacent unless the replacement is a word. Edge cases are handled as in
    `find_contamination`, and clean or null texts are returned unchanged.
    """
    text = F.when(F.isnotnull("spans"), F.col("row.text"))
    # Separators and words alternate, so word i is at index 2i + 1 (zero-based).
    pieces = F.zip_with(
        F.split(text, _WORD_PATTERN),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lambda a, b: F.array(a, b),
    )
    pieces_df = with_column_once(
        _with_hits(docs, benchmark, window), "pieces", F.flatten(pieces)
    )
    clean_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.size("pieces")),
        lambda start, end: F.array_join(
            F.slice("pieces", 2 * start + 1, 2 * (end - start) + 1), ""
        ),
    )
    return unwrap_row(
        pieces_df,
        text=F.coalesce(F.array_join(clean_segments, replacement), "row.text"),
        n_hit=F.zeroifnull("n_hit"),
    )


def _with_hits(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Wrap each document in a `row` struct and add `n_hit`, `spans` and `item_ids`, which are null if it is clean."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    ngrams_df = written(_build_benchmark_ngrams(benchmark, window))
    texts_df = ensure_min_partitions(docs.select(join_key.alias("key"), "text"))
    verified_df = join_skewed(
        written(_find_candidate_hits(texts_df, ngrams_df)),
        ngrams_df.drop("hash"),
        ["ngram"],
        spread_by=["key"],
    )
    hits_df = written(_merge_hits(verified_df))
    wrapped_df = wrap_row(
        docs,
        key=join_key,
        n_words=F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long"),
    )
    return join_skewed(
        wrapped_df, hits_df, ["key"], "left", spread_by=["key"], counted_in="copies"
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct `ngram` with its `hash`, its `length` in words and the `item_ids` that contain it."""
    items_df = with_column_once(
        benchmark.select("item_id", "text"), "words", _extract_words("text")
    ).filter("size(words) > 0")
    windows_df = _explode_ngrams(
        items_df.withColumn("length", F.least(F.size("words"), F.lit(window))),
        "item_id",
    )
    return windows_df.groupBy("ngram", "hash", "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _find_candidate_hits(texts_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Return (`key`, `start`, `ngram`) for windows whose hash may be in the benchmark, across all its n-gram lengths."""
    ngram_count, lengths = ngrams_df.agg(F.count("*"), F.collect_set("length")).first()
    words_df = with_column_once(texts_df, "words", _extract_words("text"))
    by_length_df = words_df.withColumn(
        "length", F.explode(F.lit(sorted(lengths)).cast("array<int>"))
    )
    windows_df = _explode_ngrams(by_length_df.filter("size(words) >= length"), "key")
    if ngram_count <= MAX_BROADCAST_HASHES:
        candidates_df = windows_df.join(
            F.broadcast(ngrams_df.select("hash")), "hash", "left_semi"
        )
    else:
        candidates_df = with_bloom_membership(
            windows_df, ngrams_df, "hash", "is_likely"
        ).filter("is_likely")
    return candidates_df.select("key", "start", "ngram")


def _explode_ngrams(df: DataFrame, id_col: str) -> DataFrame:
    """Explode `words` into n-grams of size `length`. Generated code reads the array in place, regardless of its size."""
    positions_df = df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    ngram_words = F.slice("words", F.col("start") + 1, "length")
    return positions_df.select(
        id_col,
        "start",
        "length",
        F.xxhash64(ngram_words).alias("hash"),
        F.array_join(ngram_words, " ").alias("ngram"),
    )


def _merge_hits(verified_df: DataFrame) -> DataFrame:
    """Aggregate hits into one row per contaminated `key`. `copies` is the number of documents with that key."""
    deduplicated_df = verified_df.groupBy("key", "start", "length", "item_ids").agg(
        F.count("*").alias("copies")
    )
    hit_positions = F.collect_list(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    merged_df = deduplicated_df.groupBy("key").agg(
        F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
        F.max("copies").alias("copies"),
    )
    spans = """zip_with(filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
                        filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
                        (opening, closing) -> named_struct('start', opening, 'end', closing + 1)) AS spans"""
    return merged_df.selectExpr(
        "key", "bigint(size(hit)) AS n_hit", spans, "item_ids", "copies"
    )


def _extract_words(column: str) -> Column:
    text = F.make_valid_utf8(column)
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
