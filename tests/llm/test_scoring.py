import math
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from hearthfeed.llm.ppm import END, START, extract_ngrams, compute_log10_probabilities
from hearthfeed.llm.queries import ppm_scores
from hearthfeed.llm.scoring import score_documents, train_and_score, train_model
from tests.llm.corpora import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    sample_rows,
    words,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples


def get_context_symbol_pairs(text, order):
    padded = START * order + ascii_lower(text).encode() + END
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def reference_ppm(train_texts, order):
    """Train a reference PPM model with a dict-based trie and an exclusion set, and return its log10 scoring function."""
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in train_texts for pair in get_context_symbol_pairs(text, order)
    ):
        for backoff in range(order + 1):
            trie[context[backoff:]][symbol] += 1

    def compute_probability(context, symbol):
        excluded, escape_prob = set(), 1.0
        for backoff in range(order + 1):
            counts = {
                candidate: count
                for candidate, count in trie[context[backoff:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(compute_probability(*pair))
        for pair in get_context_symbol_pairs(text, order)
    )


def reference_baseline(rows, is_held_out) -> list[dict]:
    tokenized_docs = [[*words(ascii_lower(text)), END] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        }
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_scores_match_reference_ppm(spark, order):
    rows = [row[:2] for row in make_edge_case_rows()] + [
        (100 + n, generate_text(n, n)) for n in range(40)
    ]

    def is_held_out(doc_id):
        return doc_id is None or doc_id % 2 == 0

    score_text = reference_ppm(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = [
        row | {"score": score_text(text)}
        for row, (_, text) in zip(reference_baseline(rows, is_held_out), rows)
    ]
    scored_df = train_and_score(
        documents(spark, rows, clashing=True), F.expr("doc_id % 2 <> 0"), order
    )
    assert_same_rows(scored_df.drop("bits_per_byte"), expected)


def test_probabilities_sum_to_one_for_each_context(spark):
    counts = Counter(
        extract_ngrams([b"abracadabra", b"cadabra barbara"], 3)[0].tolist()
    )
    contexts = [
        int.from_bytes(context)
        for context in (b"abr", b"bra", b"xra", b"xyz", START * 3)
    ]
    counts.update(
        {context << 8 | symbol: 0 for context in contexts for symbol in range(256)}
    )
    log_probs = dict(
        collect_sorted_tuples(
            compute_log10_probabilities(
                spark.createDataFrame(counts.items(), "key long, count long"), 3
            )
        )
    )
    for context in contexts:
        assert sum(
            10 ** log_probs[context << 8 | symbol] for symbol in range(256)
        ) == pytest.approx(1)


def test_sample_baseline_matches_reference_and_ppm_beats_zlib_on_held_out_texts(
    spark, sample_dir
):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    scored_table = ppm_scores(spark, sample_dir).toArrow()
    expected = reference_baseline(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_same_rows(scored_table.drop_columns(["score", "bits_per_byte"]), expected)
    held_out = [row for row in scored_table.to_pylist() if row["held_out"]]
    compressed = zlib.compress(
        "".join(ascii_lower(dict(rows)[row["doc_id"]]) for row in held_out).encode(), 9
    )
    assert -sum(row["score"] for row in held_out) * math.log2(10) < 8 * len(compressed)


def test_in_domain_text_has_lower_bits_per_byte_than_shuffled_text(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    texts = [text for _, text in rows[:20] if len(text) > 200]
    shuffled = ["".join(Random(1).sample(text, len(text))) for text in texts]
    scored_df = score_documents(
        documents(spark, enumerate(texts + shuffled)),
        train_model(documents(spark, rows[20:400])),
    )
    bits_per_byte = [
        bits for _, bits in collect_sorted_tuples(scored_df, "doc_id", "bits_per_byte")
    ]
    assert max(bits_per_byte[: len(texts)]) < min(bits_per_byte[len(texts) :])


def test_untrained_model_is_uniform_and_empty_input_returns_no_rows(spark):
    (row,) = collect_dicts(train_and_score(documents(spark, [(1, "ab")]), F.lit(False)))
    assert (row["train_tokens"], row["base_score"], row["bits_per_byte"]) == (
        0,
        0,
        pytest.approx(8),
    )
    assert train_and_score(documents(spark, []), F.lit(True)).collect() == []
