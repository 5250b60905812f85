"""Deduplicate blocks of lines by deleting from each document those it shares with an earlier one.

Rare lines and long passages serve as fingerprints for finding candidate pairs. A rare line pairs a document
with every earlier text that contains it, and a passage only with the first, so each fingerprint yields few
pairs however many copies exist. Pairs are aligned on their line hashes with patience diff, in a task that
indexes the longer document once for many shorter ones. Alignment preserves order, so a moved or repeated
passage is then aligned separately against its position in the source. The full texts are shuffled only once,
to join them with their deletions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthfeed.functions.sql import let_sql
from hearthfeed.llm.frames import (
    Batches,
    wrap_row,
    join_annotations,
    map_groups,
    ensure_min_partitions,
    unwrap_row,
    to_utf8_bytes,
    written,
)
from hearthfeed.llm.near_copies import confirm_near_copies
from hearthfeed.llm.near_duplicates import SimilarityConfig
from hearthfeed.llm.patience import (
    PositionIndex,
    align,
    find_matching_blocks,
    build_position_index,
)
from hearthfeed.llm.spans import (
    ROLLING_HASH_BASE,
    sizes_to_offsets,
    find_line_spans,
    iter_text_slices,
    find_word_spans,
)
from hearthfeed.operators.ranking import top_n_per_key
from hearthfeed.operators.skew import join_skewed

_PAIRS_PER_TASK = 1024
_ROLLING_HASH_INVERSE = np.uint64(pow(int(ROLLING_HASH_BASE), -1, 2**64))
# Bytes that start a letter or digit: ASCII alphanumerics, and UTF-8 lead bytes outside the punctuation blocks.
_IS_LETTER_START = np.array(
    [bytes([byte]).isalnum() or (byte > 0xC2 and byte != 0xE2) for byte in range(256)]
)
_COPIES_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "source": pa.int64(),
        "held_first": pa.bool_(),
        "lines": pa.list_(pa.int32()),
    }
)
_EDITS_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "deleted": pa.list_(pa.int32()),
        "copied_from": pa.list_(pa.int64()),
    }
)


def delete_copied_lines(
    docs: DataFrame,
    *,
    rare_in: int = 16,
    min_overlap_words: int = 20,
    whole_from: SimilarityConfig | None = None,
) -> DataFrame:
    """Delete copied lines from `text`, adding `deleted_lines` (zero-based) and the source ids in `copied_from`.

    A block is a run of aligned lines that is contiguous in both documents. It counts as copied if it contains at
    least `min_overlap_words` words or a rare line: one that is not just punctuation and appears in at most `rare_in`
    distinct texts. If a pair's copied blocks total at least `min_overlap_words` words, they are deleted from the
    later document. Blank lines, braces and common lines that happen to align outside such blocks are kept.

    A run of lines with enough words is a fingerprint regardless of its frequency, so passages shared by thousands of
    documents are also detected, and every occurrence in the later document is deleted. Lines are compared ignoring
    leading and trailing whitespace. An intermediate document is omitted from `copied_from` if earlier sources
    already account for its lines.

    A near duplicate would keep only its edited lines, which no longer resemble the original. If `whole_from` is set,
    a document that meets that similarity threshold with one of its sources has all its lines deleted instead.

    Documents are ordered by ascending id, nulls last, with a hash breaking ties between texts that share an id. Rows
    with the same id and text count as one document and get the same result. Every row is returned: null and empty
    texts are unchanged, and a fully copied text becomes empty. Texts are compared without truncation, and empty
    input gives empty output.
    """

    @F.arrow_udf(
        "lines array<long>, words array<long>, passages array<long>, lettered array<boolean>"
    )
    def compute_signatures_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_line_signatures(chunk, min_overlap_words)
                for chunk in iter_text_slices(texts)
            ]
        )

    doc_key = F.xxhash64("doc_id", "text")
    texts_df = ensure_min_partitions(
        docs.select(
            doc_key.alias("key"),
            F.col("doc_id").cast("long"),
            to_utf8_bytes("text").alias("text"),
        )
    )
    raw_signatures_df = texts_df.select(
        "key", "doc_id", compute_signatures_udf("text").alias("outline")
    ).select("key", "doc_id", "outline.*")
    signatures_df = written(raw_signatures_df.dropDuplicates(["key"]))
    edits_df = written(
        _aggregate_deletions(
            _align_candidate_pairs(
                signatures_df,
                written(_find_candidate_pairs(signatures_df, rare_in)),
                min_overlap_words,
            )
        )
    )
    if whole_from is not None:
        edits_df = written(
            _with_near_copy_deletions(edits_df, texts_df, signatures_df, whole_from)
        )

    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), deleted), number -> lines[number])"
    remaining_lines = F.expr(
        let_sql("lines", r"split(row.text, '\n')", remaining_lines_sql)
    )
    return unwrap_row(
        join_annotations(wrap_row(docs, key=doc_key), edits_df, "key", "left"),
        text=F.when(F.isnull("deleted"), F.col("row.text")).otherwise(
            F.array_join(remaining_lines, "\n")
        ),
        deleted_lines=F.coalesce("deleted", F.array()),
        copied_from=F.coalesce(F.array_sort("copied_from"), F.array()),
    )


def _compute_line_signatures(texts: list[bytes], min_words: int) -> pa.StructArray:
    """Compute each line's hash, word count, passage hash, and whether it contains a letter or digit.

    A line's passage is the shortest run of lines that starts there and has at least `min_words` words. The passage
    hash is null if the line is blank or there is no such run.
    """
    words = find_word_spans(texts)
    lines = find_line_spans(texts)
    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    has_words = end_word > first_word
    starts, ends = np.zeros((2, len(lines)), np.int64)
    starts[has_words], ends[has_words] = (
        words.starts[first_word[has_words]],
        words.ends[end_word[has_words] - 1],
    )
    line_hashes = replace(lines, starts=starts, ends=ends).hashes()

    # Use a polynomial rolling hash over the lines, so order matters and a one-line passage keeps its line hash.
    powers, inverses = (
        np.cumprod(np.full(len(lines), factor))
        for factor in (ROLLING_HASH_BASE, _ROLLING_HASH_INVERSE)
    )
    prefix_sums = sizes_to_offsets((line_hashes * powers).view(np.int64))
    last_line = np.searchsorted(end_word, first_word + min_words)
    has_passage = has_words & (last_line < np.arange(len(lines)) + lines.remaining())
    passage_hashes = (
        prefix_sums[np.minimum(last_line + 1, len(lines))] - prefix_sums[:-1]
    ) * inverses.view(np.int64)
    has_alnum = np.logical_or.reduceat(_IS_LETTER_START[lines.data], lines.starts)

    columns = (
        line_hashes.view(np.int64),
        end_word - first_word,
        pa.array(passage_hashes, mask=~has_passage),
        has_alnum,
    )
    list_arrays = [pa.ListArray.from_arrays(lines.bounds, column) for column in columns]
    return pa.StructArray.from_arrays(
        list_arrays, ["lines", "words", "passages", "lettered"]
    )


def _find_candidate_pairs(signatures_df: DataFrame, max_doc_freq: int) -> DataFrame:
    """Return the document pairs to align, as the keys of the later (`key`), longer (`host`) and shorter (`guest`) one.

    Each pair also has the short `rare` lines it shares, the `passages` that first appeared in the earlier document,
    and a `held_first` flag that is true if any shared fingerprint first appeared there.
    """
    # A line with enough words is also a one-line passage with the same hash.
    lines = F.expr("filter(lines, (line, i) -> lettered[i])")
    passages = F.array_compact("passages")
    short_lines = F.array_except(lines, passages)
    long_lines = F.array_intersect(lines, passages)
    fingerprints_by_kind = F.array(
        short_lines, long_lines, F.array_except(passages, lines)
    )
    is_line = F.col("kind") < 2
    is_passage = F.col("kind") > 0
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "key", "size")
    signatures_df = signatures_df.withColumn("size", F.size("lines"))

    def explode_fingerprints(df: DataFrame, *columns: str) -> DataFrame:
        by_kind_df = df.select(
            *columns, F.posexplode(fingerprints_by_kind).alias("kind", "clues")
        )
        return by_kind_df.select(*columns, "kind", F.explode("clues").alias("clue"))

    # Deduplicate identical texts, keeping the earliest document as the representative.
    signature_aggs = (
        F.first(name).alias(name) for name in ("lines", "lettered", "passages")
    )
    grouped_by_text = signatures_df.groupBy(F.xxhash64("lines"))
    distinct_texts_df = grouped_by_text.agg(
        F.min(sort_key).alias("place"), F.count("*").alias("copies"), *signature_aggs
    )
    fingerprints_df = explode_fingerprints(
        distinct_texts_df.select("*", "place.*"), "key", "doc_id", "size", "copies"
    )
    # Keeping max_doc_freq + 1 texts per fingerprint is enough to tell that a line is not rare.
    earliest_df = top_n_per_key(
        fingerprints_df,
        ["clue", "kind"],
        [F.asc_nulls_last("doc_id"), "key"],
        max(max_doc_freq, 1) + 1,
    )
    postings_df = earliest_df.groupBy("clue", "kind").agg(
        F.sort_array(F.collect_list(sort_key)).alias("holders"),
        F.sum("copies").alias("documents"),
    )
    is_rare = is_line & (F.size("holders") <= max_doc_freq)
    source_docs = F.when(is_rare, F.col("holders")).when(
        is_passage, F.slice("holders", 1, 1)
    )
    inverted_index_df = written(
        postings_df.where("documents > 1")
        .select("clue", source_docs.alias("holders"))
        .dropna()
    )

    matches_df = join_skewed(
        explode_fingerprints(signatures_df, "key", "doc_id", "size"),
        inverted_index_df,
        ["clue"],
        spread_by=["key"],
    )
    candidates_df = matches_df.select(
        "*", F.posexplode("holders").alias("number", "holder")
    ).where(F.col("holder") < sort_key)
    longer_key, shorter_key = (
        F.expr(f"if(size {op} holder.size, key, holder.key)") for op in (">", "<=")
    )
    return candidates_df.groupBy(
        "key", longer_key.alias("host"), shorter_key.alias("guest")
    ).agg(
        F.collect_list(F.when(~is_passage, F.col("clue"))).alias("rare"),
        F.collect_list(
            F.when(is_passage & (F.col("number") == 0), F.col("clue"))
        ).alias("passages"),
        F.bool_or(F.col("number") == 0).alias("held_first"),
    )


@dataclass
class _LineSignatures:
    key: int
    doc_id: int | None
    lines: list[int]
    words: list[int]
    passages: list[int | None]

    @cached_property
    def line_places(self) -> PositionIndex:
        return build_position_index(self.lines)

    @cached_property
    def passage_places(self) -> PositionIndex:
        return build_position_index(self.passages)

    def passage_from(self, start: int, min_words: int) -> list[int]:
        end, word_count = start, 0
        while word_count < min_words:
            end, word_count = end + 1, word_count + self.words[end]
        return self.lines[start:end]


def _find_copied_lines(
    earlier: _LineSignatures,
    later: _LineSignatures,
    rare_lines: set[int],
    passages: list[int],
    min_words: int,
) -> set[int]:
    if len(later.lines) > len(earlier.lines):
        matches = [
            (i, j) for j, i in align(later.lines, earlier.lines, later.line_places)
        ]
    else:
        matches = align(earlier.lines, later.lines, earlier.line_places)
    copied_lines = set()
    for block in find_matching_blocks(matches):
        if sum(later.words[line] for line in block) >= min_words or any(
            later.lines[line] in rare_lines for line in block
        ):
            copied_lines.update(block)
    if sum(later.words[line] for line in copied_lines) < min_words:
        copied_lines.clear()
    for passage in passages if len(copied_lines) < len(later.lines) else ():
        source_lines = earlier.passage_from(
            earlier.passage_places[passage][0], min_words
        )
        for start in later.passage_places[passage]:
            if len(
                align(source_lines, later.lines[start : start + len(source_lines)])
            ) == len(source_lines):
                copied_lines.update(range(start, start + len(source_lines)))
    return copied_lines


def _align_candidate_pairs(
    signatures_df: DataFrame, pairs_df: DataFrame, min_words: int
) -> DataFrame:
    """For each overlapping pair, return the `lines` that the later document copied from the `source`."""

    def align_group(batches: Batches) -> Batches:
        rows, overlaps = _iter_rows(batches), []
        longer = _LineSignatures(**next(rows)["outline"])
        for pair in rows:
            shorter = _LineSignatures(**pair["outline"])
            earlier, later = (
                (shorter, longer) if pair["key"] == longer.key else (longer, shorter)
            )
            if copied_lines := _find_copied_lines(
                earlier, later, set(pair["rare"]), pair["passages"], min_words
            ):
                overlaps.append(
                    (
                        later.key,
                        earlier.doc_id,
                        pair["held_first"],
                        np.fromiter(copied_lines, np.int32),
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(overlaps, pa.struct(_COPIES_SCHEMA))
        )

    hot_keys_df = written(
        pairs_df.groupBy("host").count().where(F.col("count") > _PAIRS_PER_TASK)
    )
    salt = F.pmod(F.hash("guest"), F.ceil(F.col("count") / _PAIRS_PER_TASK))
    with_counts_df = join_skewed(
        pairs_df, hot_keys_df, ["host"], "left", spread_by=["guest"], counted_in="count"
    )
    salted_df = with_counts_df.withColumn("group", F.xxhash64("host", salt))

    lookup_df = signatures_df.select(
        "key", F.struct("key", "doc_id", "lines", "words", "passages").alias("outline")
    )
    longer_df = (
        salted_df.select("host", "group")
        .distinct()
        .join(lookup_df.withColumnRenamed("key", "host"), "host")
    )
    shorter_df = join_skewed(
        salted_df,
        lookup_df.withColumnRenamed("key", "guest"),
        ["guest"],
        spread_by=["host"],
    )
    combined_df = (
        longer_df.unionByName(shorter_df, allowMissingColumns=True)
        .drop("host", "guest", "count")
        .repartition("group")
    )
    longer_first_df = combined_df.sortWithinPartitions("group", F.isnotnull("key"))
    return map_groups(
        longer_first_df,
        "group",
        align_group,
        from_arrow_schema(_COPIES_SCHEMA).simpleString(),
    )


def _aggregate_deletions(overlaps_df: DataFrame) -> DataFrame:
    """Aggregate overlaps into one row per document, with its `deleted` lines and the source ids in `copied_from`."""

    def merge_overlaps(batches: Batches) -> Batches:
        deleted_lines, source_ids = set(), set()
        for overlap in _iter_rows(batches):
            if overlap["held_first"] or not deleted_lines.issuperset(overlap["lines"]):
                source_ids.add(overlap["source"])
            deleted_lines.update(overlap["lines"])
        yield pa.record_batch(
            [[overlap["key"]], [sorted(deleted_lines)], [list(source_ids)]],
            _EDITS_SCHEMA,
        )

    earliest_first_df = overlaps_df.repartition("key").sortWithinPartitions(
        "key", F.asc_nulls_last("source")
    )
    return map_groups(
        earliest_first_df,
        "key",
        merge_overlaps,
        from_arrow_schema(_EDITS_SCHEMA).simpleString(),
    )


def _with_near_copy_deletions(
    edits_df: DataFrame,
    texts_df: DataFrame,
    signatures_df: DataFrame,
    min_similarity: SimilarityConfig,
) -> DataFrame:
    with_counts_df = written(
        edits_df.join(
            signatures_df.select("key", "doc_id", F.size("lines").alias("n_lines")),
            "key",
        )
    )
    candidates_df = with_counts_df.where("size(deleted) < n_lines").select(
        "key", "doc_id", F.explode("copied_from").alias("source")
    )
    near_copies_df = confirm_near_copies(
        texts_df, candidates_df, min_similarity
    ).withColumn("is_whole", F.lit(True))
    deleted_sql = "if(is_whole, sequence(0, n_lines - 1), deleted) AS deleted"
    return with_counts_df.join(near_copies_df, "key", "left").selectExpr(
        "key", deleted_sql, "copied_from"
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
