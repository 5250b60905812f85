"""Quality filters based on the fraction of a text covered by duplicate lines and repeated word n-grams.

Each text is evaluated independently, so no shuffle is needed. The default thresholds are those published by
Rae et al., "Scaling Language Models" (2021), table A1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.frames import (
    wrap_row,
    ensure_min_partitions,
    unwrap_row,
    to_utf8_bytes,
)
from hearthfeed.llm.spans import (
    ROLLING_HASH_BASE,
    Spans,
    sizes_to_offsets,
    find_line_spans,
    mix64,
    iter_text_slices,
    find_word_spans,
)

_SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must meet to be kept. Character shares count only characters inside words.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent in repeated n-grams
    of `repeat_window` words. The other rules limit the share of lines that duplicate an earlier
    line, the share of characters in those lines and, per n-gram length, the share of characters in the
    repeated n-gram with the highest coverage and in all repeated n-grams combined.

    A short text can exceed a limit just by having the same header and footer line. So if exactly one line is
    duplicated, occurs twice, and both copies total at most `tolerated_chars`, the text only has to meet the
    limits with the second copy removed. The limits apply to all other repetition regardless of text length.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    tolerated_chars: int = 160
    max_dup_line_share: float = 0.30
    max_dup_line_char_share: float = 0.20
    max_top_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    max_dup_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def limits(self) -> dict[str, float]:
        """Return the maximum allowed value of each share, keyed by column name."""
        return {
            "dup_line_share": self.max_dup_line_share,
            "dup_line_char_share": self.max_dup_line_char_share,
            **{
                f"top_{n}gram_share": limit
                for n, limit in self.max_top_ngram_share.items()
            },
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.max_dup_ngram_share.items()
            },
        }


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Return `docs` with count columns, one column per share that the rules limit, `base_failed` and `kept`.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
    that duplicate an earlier line) and `n_repeat_words`. Every occurrence of a repeated n-gram counts,
    including the first. A null or empty text scores 0 on all metrics and fails; texts of any length
    are measured in full; a share equal to its limit passes. Each input row produces one output row regardless
    of its id, so empty input returns no rows.
    """
    evaluated = _evaluate_rules(docs, rules or RepetitionRules())
    return unwrap_row(
        evaluated, **{name: F.col(name) for name in evaluated.columns if name != "row"}
    )


def drop_repetitive(docs: DataFrame, rules: RepetitionRules | None = None) -> DataFrame:
    """Return the rows of `docs` that `measure_repetition` marks as `kept`, unchanged."""
    return unwrap_row(_evaluate_rules(docs, rules or RepetitionRules()).filter("kept"))


def _evaluate_rules(docs: DataFrame, rules: RepetitionRules) -> DataFrame:
    column_types = (
        dict.fromkeys(_COUNT_COLUMNS, "long")
        | dict.fromkeys(rules.limits(), "double")
        | {"shares_met": "boolean"}
    )

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(_compute_repetition_metrics(chunk, rules)).select(
                list(column_types)
            )
            for chunk in iter_text_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    passes_rules = F.col("shares_met") & ~base_failed
    # Mark the UDF nondeterministic, or predicate pushdown of a filter on `kept` would evaluate it twice.
    with_metrics = wrap_row(
        ensure_min_partitions(docs),
        measures=compute_metrics.asNondeterministic()(to_utf8_bytes("text")),
    )
    evaluated = with_metrics.select("row", "measures.*").withColumns(
        {"base_failed": base_failed, "kept": passes_rules}
    )
    return evaluated.drop("shares_met")


def _compute_repetition_metrics(
    texts: list[bytes], rules: RepetitionRules
) -> dict[str, np.ndarray]:
    """Compute metrics on the full texts, plus `shares_met`, which tolerates one short line occurring twice."""

    def within_limits(shares: dict[str, np.ndarray]) -> np.ndarray:
        return np.all(
            [shares[name] <= limit for name, limit in rules.limits().items()], axis=0
        )

    metrics = _compute_base_metrics(texts, rules)
    shares_met = within_limits(metrics)
    is_short_duplicate = (
        2 * np.rint(metrics["dup_line_char_share"] * metrics["word_chars"])
        <= rules.tolerated_chars
    )
    recheck_indices = np.flatnonzero(
        ~shares_met & (metrics["n_dup_lines"] == 1) & is_short_duplicate
    )
    if len(recheck_indices):
        deduplicated_texts = [
            b"\n".join(dict.fromkeys(texts[index].split(b"\n")))
            for index in recheck_indices
        ]
        shares_met[recheck_indices] = within_limits(
            _compute_base_metrics(deduplicated_texts, rules)
        )
    return metrics | {"shares_met": shares_met}


def _compute_base_metrics(
    texts: list[bytes], rules: RepetitionRules
) -> dict[str, np.ndarray]:
    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    words = find_word_spans(texts)
    lines = find_line_spans(texts)
    word_text_indices = words.owners()
    continuation_word_indices = np.searchsorted(
        words.ends, np.flatnonzero(words.data & 0xC0 == 0x80), "right"
    )
    char_offsets = sizes_to_offsets(
        words.ends
        - words.starts
        - np.bincount(continuation_word_indices, minlength=len(words))
    )
    word_chars = np.diff(char_offsets[words.bounds])
    char_denominator = np.maximum(word_chars, 1)

    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    line_text_indices = lines.owners()
    has_words = end_word > first_word
    is_duplicate = has_words.copy()
    is_duplicate[
        np.unique(lines.hashes() + mix64(line_text_indices), return_index=True)[1]
    ] = False
    dup_lines = sum_per_text(line_text_indices[is_duplicate])
    dup_line_chars = sum_per_text(
        line_text_indices[is_duplicate],
        (char_offsets[end_word] - char_offsets[first_word])[is_duplicate],
    )

    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]
        ),
        "n_dup_lines": dup_lines,
        "dup_line_share": dup_lines
        / np.maximum(sum_per_text(line_text_indices[has_words]), 1),
        "dup_line_char_share": dup_line_chars / char_denominator,
    }
    max_n = max(
        [rules.repeat_window, *rules.max_top_ngram_share, *rules.max_dup_ngram_share]
    )
    for n, starts, occurrences in _find_repeated_ngrams(words, max_n):
        text_indices = word_text_indices[starts]
        # Clip each n-gram at the start of the next so that overlapping words are counted once.
        ends = np.minimum(starts + n, np.append(starts[1:], len(words)))
        if n == rules.repeat_window:
            metrics["n_repeat_words"] = sum_per_text(text_indices, ends - starts)
        if n in rules.max_dup_ngram_share:
            metrics[f"dup_{n}gram_share"] = (
                sum_per_text(text_indices, char_offsets[ends] - char_offsets[starts])
                / char_denominator
            )
        if n in rules.max_top_ngram_share:
            top_ngram_chars = np.zeros(len(texts), np.int64)
            np.maximum.at(
                top_ngram_chars,
                text_indices,
                occurrences * (char_offsets[starts + n] - char_offsets[starts]),
            )
            metrics[f"top_{n}gram_share"] = np.minimum(
                top_ngram_chars / char_denominator, 1.0
            )
    return metrics


def _find_repeated_ngrams(
    words: Spans, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length n, yield n and the start positions and occurrence counts of n-grams repeated within a text.

    An n-gram can repeat only if its first n - 1 words do, so only those rolling hashes are extended.
    """
    word_hashes = words.hashes()
    remaining_words = words.remaining()
    starts = np.arange(len(words))
    rolling_hashes = mix64(words.owners())
    for n in range(1, max_n + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        )
        _, inverse, counts = np.unique(
            rolling_hashes, return_inverse=True, return_counts=True
        )
        occurrences = counts[inverse]
        is_repeated = occurrences > 1
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield n, starts, occurrences[is_repeated]
