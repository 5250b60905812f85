"""Queries that run the corpus operators with standard settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthfeed.llm.chat import with_part_offsets, render_chats, rotate_perspectives
from hearthfeed.llm.decontamination import find_contamination
from hearthfeed.llm.encoding import load_tokenizer_definition
from hearthfeed.llm.frames import to_utf8_bytes
from hearthfeed.llm.infilling import fill_in_middle, restore_order
from hearthfeed.llm.line_dedup import delete_copied_lines
from hearthfeed.llm.mixing import assign_cyclic_weights, plan_mix
from hearthfeed.llm.near_duplicates import find_near_duplicate_groups
from hearthfeed.llm.packing import pack_documents
from hearthfeed.llm.repetition import measure_repetition
from hearthfeed.llm.scoring import train_and_score
from hearthfeed.llm.sharding import shard_documents
from hearthfeed.llm.vector_search import find_nearest_neighbours
from hearthfeed.llm.warc import read_archives, resolve_revisits, write_archives
from hearthfeed.workspace import new_output_path

SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
NUM_SHARDS = 24
NUM_NEIGHBOURS = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared directory, read them back, and return each page's record metadata."""
    archive_dir = new_output_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir).drop("payload"))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "fault",
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    metrics = measure_repetition(_texts(spark, data_dir)).drop("text")
    share_columns = [name for name in metrics.columns if name.endswith("_share")]
    return metrics.select(*metrics.drop(*share_columns).columns, *share_columns)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, as text and token ids with loss masks."""
    chats = rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))
    return with_part_offsets(
        render_chats(chats, load_tokenizer_definition(CHAT_TOKENIZER)).drop("messages")
    )


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report their source documents."""
    return delete_copied_lines(_texts(spark, data_dir))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(_texts(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        _texts(spark, data_dir), load_tokenizer_definition(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size, with at most two epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under models trained on 80% of the corpus."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    return train_and_score(_texts(spark, data_dir), learn_from=~is_held_out)


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding among all embeddings, by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), NUM_NEIGHBOURS
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts.

    The layout depends on all rows, so there is no guarantee about it after adding a shard and `grown_shard` is null.
    """
    doc_stats = _texts(spark, data_dir).select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("long") + 8).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash"),
    )
    sharded = shard_documents(doc_stats, NUM_SHARDS, content="text_hash")
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matched item ids."""
    contamination = find_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    digest = F.sha2(
        F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256
    )
    item_count = F.size("item_ids").cast("long").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        item_count,
        digest.alias("items_sha256"),
        "contaminated",
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the training example and the restored text."""
    examples = fill_in_middle(_texts(spark, data_dir)).withColumn(
        "output_sha256", F.sha2("text", 256)
    )
    split_columns = ("doc_id", "units AS n", "form", "prefix_chars", "middle_chars")
    return restore_order(examples).selectExpr(
        *split_columns, "output_sha256", "sha2(text, 256) AS restored_sha256"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
