"""Build training examples from multi-speaker dialogues, one from each speaker's perspective."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.llm.encoding import Encoder, make_encoder_factory
from hearthfeed.llm.frames import (
    wrap_row,
    ensure_min_partitions,
    unwrap_row,
    with_prefix_sums,
    written,
)
from hearthfeed.llm.spans import sizes_to_offsets
from hearthfeed.operators.skew import join_skewed

# ChatML special tokens. They take the first two ids after the tokenizer's vocabulary.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_OVERHEAD_BYTES = 32
_CHATS_PER_CALL = 2048
_TURN_ORDER = ("unnumbered", "turn", "speaker")
# The text segments that make up a message, in order.
_SEGMENT_TYPES = _OPENING, _HEADER, _CONTENT, _CLOSING, _BREAK = range(5)
_RENDERED_SCHEMA = {
    "text": "string",
    "loss_spans": "array<struct<start: long, end: long>>",
    "input_ids": "array<int>",
    "loss_mask": "array<boolean>",
}


def rotate_perspectives(
    turns: DataFrame,
    *,
    speaker: str = "role",
    system: str = "system",
    part_bytes: int = 2**20,
) -> DataFrame:
    """Return each dialogue once per participant, as (`conv_id`, `participant`, `part`, `n_parts`, `messages`).

    `turns` must have `conv_id`, `turn`, `text` and the `speaker` column. In the (`role`, `name`, `content`)
    messages, the participant is the assistant, other speakers are named users, and the `system` speaker keeps
    the system role. Dialogues larger than `part_bytes` are split at turn boundaries so that no task holds a large
    dialogue; concatenating the parts in ascending order restores it. Parts are chunks of one example, not standalone
    examples: only the first has the opening turns, and a participant may have no turns in some. A row with
    `n_parts` equal to 1 is a complete dialogue, and its texts are shuffled only once.

    A null speaker is an unnamed user with no perspective, so a dialogue with only null-speaker and system turns
    produces no rows. Null texts become empty strings, null turn numbers sort last, and ties are broken by speaker
    and text hash. Duplicate rows are kept as repeated turns, and null ids form one dialogue. Other columns are
    ignored. Empty input produces no rows.
    """
    turns_df = turns.select(
        F.struct("conv_id").alias("dialogue"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.make_valid_utf8(F.col(speaker).cast("string")).alias("speaker"),
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("content"),
    )
    sizes_df = turns_df.groupBy("dialogue").agg(F.sum(_turn_bytes()).alias("bytes"))
    oversized_df = written(
        sizes_df.filter(F.col("bytes") > part_bytes).select("dialogue")
    )
    if oversized_df.isEmpty():
        perspectives_df = _build_single_part_dialogues(turns_df, system)
    else:
        single_part_df, multipart_df = (
            join_skewed(turns_df, oversized_df, ["dialogue"], how, spread_by=["turn"])
            for how in ("left_anti", "left_semi")
        )
        perspectives_df = _build_single_part_dialogues(
            single_part_df, system
        ).unionByName(_build_multipart_dialogues(multipart_df, system, part_bytes))

    def to_message(turn: Column) -> Column:
        role = F.when(turn.speaker == F.col("participant"), "assistant").when(
            turn.speaker == system, "system"
        )
        name = F.when(role.isNull(), turn.speaker)
        return F.struct(
            role.otherwise("user").alias("role"),
            name.alias("name"),
            turn.content.alias("content"),
        )

    messages = F.transform("turns", to_message).alias("messages")
    return perspectives_df.select(
        "dialogue.conv_id", "participant", "part", "n_parts", messages
    )


def render_chats(chats: DataFrame, tokenizer: str) -> DataFrame:
    """Render each chat's `messages` as ChatML `text` and `input_ids`, and add `loss_spans` and `loss_mask`.

    The loss covers assistant content and its end-of-turn token. `loss_spans` are end-exclusive code point offsets
    into the text, and `loss_mask` is per token. `tokenizer` is the content of a tokenizer file. Names are quoted
    and special tokens inside a message are encoded as plain text, so a speaker cannot inject a turn into the ids.

    Null or empty `messages` render as empty text. A null role or content is treated as an empty string.
    """
    get_encoder = make_encoder_factory(
        chats.sparkSession, tokenizer, specials_as_text=True
    )

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RENDERED_SCHEMA.items())
    )
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunks = (
                batch[start : start + _CHATS_PER_CALL]
                for start in range(0, len(batch), _CHATS_PER_CALL)
            )
            yield pa.concat_arrays(
                [_render_batch(chunk, get_encoder()) for chunk in chunks]
            )

    rendered_df = wrap_row(chats, rendered=render("messages"))
    return unwrap_row(
        rendered_df, **{name: F.col("rendered")[name] for name in _RENDERED_SCHEMA}
    )


def with_part_offsets(rendered: DataFrame) -> DataFrame:
    """Add `char_start` and `token_start`, the offsets of each rendered part within its full example.

    Both are 0 for single-part dialogues, which are not shuffled again. Empty input produces no rows.
    """
    single_part_df = rendered.filter("n_parts = 1").withColumns(
        dict.fromkeys(("char_start", "token_start"), F.expr("0L"))
    )
    multipart_df = rendered.filter("n_parts > 1")
    if multipart_df.isEmpty():
        return single_part_df
    sizes = {"char_start": F.length("text"), "token_start": F.size("input_ids")}
    return single_part_df.unionByName(
        with_prefix_sums(
            written(multipart_df), ["conv_id", "participant"], ["part"], **sizes
        )
    )


def _turn_bytes() -> Column:
    return F.octet_length("content") + _TURN_OVERHEAD_BYTES


def _collect_sorted_turns(*order: str | Column) -> Column:
    """Aggregate a group's (`speaker`, `content`) turns into an array sorted by `order`."""
    entries = F.collect_list(
        F.struct(*order, F.struct("speaker", "content").alias("said"))
    )
    return F.sort_array(entries)["said"].alias("turns")


def _build_single_part_dialogues(turns_df: DataFrame, system: str) -> DataFrame:
    """Collect the `turns` of dialogues that fit in one `part`, with one row per `participant`."""
    turns = _collect_sorted_turns(*_TURN_ORDER, F.xxhash64("content"))
    dialogues_df = turns_df.repartition("dialogue").groupBy("dialogue").agg(turns)
    participants = F.filter(
        F.array_distinct("turns.speaker"), lambda speaker: speaker != system
    )
    return dialogues_df.withColumn("participant", F.explode(participants)).selectExpr(
        "*", "0L AS part", "1L AS n_parts"
    )


def _build_multipart_dialogues(
    turns_df: DataFrame, system: str, part_bytes: int
) -> DataFrame:
    """Like `_build_single_part_dialogues`, but for any size: each turn is assigned to a part by its byte offset."""
    hashed_df = turns_df.withColumn("draw", F.xxhash64("content"))
    offsets_df = with_prefix_sums(
        hashed_df, ["dialogue"], [*_TURN_ORDER, "draw"], before=_turn_bytes()
    )
    part = F.expr(f"before DIV {part_bytes}").alias("part")
    parts_df = written(
        offsets_df.groupBy("dialogue", part).agg(_collect_sorted_turns("before"))
    )
    speakers_df = parts_df.select(
        "dialogue", F.explode("turns.speaker").alias("participant")
    )
    distinct_speakers_df = written(
        speakers_df.filter(F.col("participant") != system).distinct()
    )
    part_counts_df = parts_df.groupBy("dialogue").agg(F.count("*").alias("n_parts"))
    participants_df = join_skewed(
        distinct_speakers_df, part_counts_df, ["dialogue"], spread_by=["participant"]
    )
    return join_skewed(
        ensure_min_partitions(parts_df),
        written(participants_df),
        ["dialogue"],
        spread_by=["part"],
    )


def _render_headers(roles: pa.StringArray, names: pa.StringArray) -> pa.StringArray:
    """Render each message's header line: its role, followed by its quoted name if present."""
    name_dict = names.dictionary_encode()
    quoted_names = [
        f" name={json.dumps(name, ensure_ascii=False)}"
        for name in name_dict.dictionary.to_pylist()
    ]
    labels = pa.array(quoted_names, pa.string()).take(name_dict.indices)
    return pc.binary_join_element_wise(roles, labels, "\n", "", null_handling="replace")


def _render_batch(chats: pa.ListArray, encoder: Encoder) -> pa.StructArray:
    roles, names, contents = (
        pc.struct_field(chats.flatten(), name) for name in ("role", "name", "content")
    )
    message_counts = chats.value_lengths().fill_null(0).to_numpy()
    is_assistant = (
        pc.equal(roles, "assistant").fill_null(False).to_numpy(zero_copy_only=False)
    )

    # A dialogue's perspectives are adjacent, so dictionary encoding lets their shared text be tokenized once.
    text_dict = pa.concat_arrays(
        [_render_headers(roles, names), contents.fill_null("")]
    ).dictionary_encode()
    segments = pa.concat_arrays(
        [pa.array([TURN_START, TURN_END, "\n"]), text_dict.dictionary]
    )
    encoded = encoder.encode(segments[2:])
    vocab_size = encoder.tokenizer.get_vocab_size()
    segment_token_ids = pa.concat_arrays(
        [pa.array([[vocab_size], [vocab_size + 1]], encoded.type), encoded]
    )

    segment_indices = np.empty((len(roles), len(_SEGMENT_TYPES)), np.int64)
    segment_indices[:, [_OPENING, _CLOSING, _BREAK]] = range(3)
    segment_indices[:, [_HEADER, _CONTENT]] = (
        3 + text_dict.indices.to_numpy().reshape(2, len(roles)).T
    )
    segment_loss_mask = np.outer(
        is_assistant, np.isin(_SEGMENT_TYPES, [_CONTENT, _CLOSING])
    )
    chat_offsets = sizes_to_offsets(message_counts * len(_SEGMENT_TYPES))

    char_offsets = sizes_to_offsets(
        pc.utf8_length(segments).to_numpy()[segment_indices.ravel()]
    )
    starts = (
        char_offsets[:-1].reshape(segment_indices.shape)
        - np.repeat(char_offsets[chat_offsets[:-1]], message_counts)[:, None]
    )
    loss_spans = pa.StructArray.from_arrays(
        [starts[is_assistant, _CONTENT], starts[is_assistant, _BREAK]], ["start", "end"]
    )
    token_ids = segment_token_ids.take(segment_indices.ravel())
    token_offsets = token_ids.offsets.take(chat_offsets)
    columns = [
        pc.binary_join(
            pa.ListArray.from_arrays(
                chat_offsets, segments.take(segment_indices.ravel())
            ),
            "",
        ),
        pa.ListArray.from_arrays(
            sizes_to_offsets(is_assistant)[sizes_to_offsets(message_counts)], loss_spans
        ),
        pa.ListArray.from_arrays(token_offsets, token_ids.values.cast(pa.int32())),
        pa.ListArray.from_arrays(
            token_offsets,
            np.repeat(segment_loss_mask.ravel(), token_ids.value_lengths().to_numpy()),
        ),
    ]
    return pa.StructArray.from_arrays(columns, list(_RENDERED_SCHEMA))
