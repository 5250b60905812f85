"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. All stages except
the last preserve their input columns and recompute `n_chars` whenever the text changes.
Empty input produces empty output at every stage. See each operator's docstring for how it handles nulls,
very long texts, ties and duplicate rows. Extra columns are passed through regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.llm.encoding import load_tokenizer_definition
from hearthfeed.llm.frames import written
from hearthfeed.llm.line_dedup import delete_copied_lines
from hearthfeed.llm.mixing import assign_cyclic_weights, mix_sources
from hearthfeed.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from hearthfeed.llm.packing import pack_documents
from hearthfeed.llm.queries import PACKING_TOKENIZER, SOURCE_WEIGHTS, read_corpus_table
from hearthfeed.llm.repetition import drop_repetitive
from hearthfeed.llm.spans import WHITESPACE_CHARS

MIN_WORDS = 20
COPIED_FRACTION_THRESHOLD = 0.75


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines copied from earlier documents, and drop documents that are reduced to fragments.

    A document that lost lines is dropped if it was a near duplicate of one it copied from (the next stage could
    no longer detect this), falls below the quality rules' minimum word count, or lost at least 75% of its text.
    """

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        deduplicated = delete_copied_lines(
            df.withColumn("bytes_before", F.octet_length("text")),
            whole_from=SimilarityConfig(),
        )
        has_min_words = F.col("text").rlike(
            rf"\A(?:[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++){{{MIN_WORDS}}}"
        )
        retains_enough_text = F.octet_length("text") > (
            1 - COPIED_FRACTION_THRESHOLD
        ) * F.col("bytes_before")
        return deduplicated.filter(
            (F.size("deleted_lines") == 0) | (has_min_words & retains_enough_text)
        )

    return _apply_text_transform(docs, deduplicate_and_filter)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or truncate each source to match its weight. A document sampled twice yields two rows with the same id."""
    return _apply_text_transform(
        docs, lambda df: mix_sources(df, assign_cyclic_weights(df, SOURCE_WEIGHTS))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed corpus and assign each chunk, with its token ids, a position in a sequence."""
    return pack_documents(docs, load_tokenizer_definition(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory for the next stage."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = written(stage(spark, df, sf_dir))
    return df


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform, nesting pass-through columns in a struct to avoid collisions with the columns it adds."""
    input_columns = [
        name for name in docs.columns if name in ("doc_id", "text", "source")
    ]
    passthrough = docs.drop(*input_columns)
    transformed = transform(
        docs.select(
            *input_columns,
            F.struct(*(F.col(f"`{name}`") for name in passthrough.columns)).alias(
                "others"
            ),
        )
    )
    restored_columns = {name: F.col("others")[name] for name in passthrough.columns} | {
        "n_chars": F.length("text").cast("long")
    }
    return transformed.select(
        *(
            restored_columns.get(name, F.col(f"`{name}`")).alias(name)
            for name in docs.columns
        )
    )
