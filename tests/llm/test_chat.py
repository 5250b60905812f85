"""All conversations in this module are synthetic test data."""

from collections import Counter
from itertools import compress
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearthfeed.llm.chat import (
    TURN_END,
    TURN_START,
    with_part_offsets,
    render_chats,
    rotate_perspectives,
)
from hearthfeed.llm.encoding import load_tokenizer_definition
from hearthfeed.llm.queries import CHAT_TOKENIZER, chat_perspectives
from tests.llm.corpora import generate_text, sample_rows, arrow_to_df
from tests.support.compare import collect_dicts

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def turns(spark, rows):
    return arrow_to_df(
        spark,
        pa.Table.from_pylist(
            [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
        ),
        clashing=True,
    )


def rendered(spark, rows, **options) -> dict:
    chats_df = render_chats(
        rotate_perspectives(turns(spark, rows), **options),
        load_tokenizer_definition(CHAT_TOKENIZER),
    )
    return {
        (row["conv_id"], row["participant"], row["part"]): row
        for row in collect_dicts(with_part_offsets(chats_df))
    }


def get_loss_span_texts(row) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]


@pytest.fixture(scope="module")
def tokenizer():
    chat_tokenizer = Tokenizer.from_str(load_tokenizer_definition(CHAT_TOKENIZER))
    chat_tokenizer.add_tokens([TURN_START, TURN_END])
    return chat_tokenizer


def test_each_participant_is_rendered_as_assistant_once(spark):
    messages = [
        ("system", "Be brief."),
        ("Ana", "Hi"),
        ("Bo", "Olé"),
        ("Cy", "Yo"),
        ("Ana", "Bye"),
    ]
    chats = rendered(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    assert {name: get_loss_span_texts(row) for (_, name, _), row in chats.items()} == {
        "Ana": ["Hi<|im_end|>", "Bye<|im_end|>"],
        "Bo": ["Olé<|im_end|>"],
        "Cy": ["Yo<|im_end|>"],
    }
    assert chats[1, "Bo", 0]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        '<|im_start|>user name="Ana"\nHi<|im_end|>\n'
        "<|im_start|>assistant\nOlé<|im_end|>\n"
        '<|im_start|>user name="Cy"\nYo<|im_end|>\n'
        '<|im_start|>user name="Ana"\nBye<|im_end|>\n'
    )


def test_loss_spans_cover_each_sample_turn_once_and_ids_decode_to_text(
    spark, sample_dir, tokenizer
):
    chats = collect_dicts(chat_perspectives(spark, sample_dir))
    rows = sample_rows(sample_dir, "conversations", "conv_id", "role", "text")
    expected = Counter(
        (conv_id, role, text + TURN_END)
        for conv_id, role, text in rows
        if role != "system"
    )
    assert (
        Counter(
            (row["conv_id"], row["participant"], text)
            for row in chats
            for text in get_loss_span_texts(row)
        )
        == expected
    )
    for row in chats:
        assert tokenizer.decode(row["input_ids"]) == row["text"]
        assert tokenizer.decode(
            list(compress(row["input_ids"], row["loss_mask"]))
        ) == "".join(get_loss_span_texts(row))


def test_handles_nulls_ties_duplicates_and_special_token_injection(spark, tokenizer):
    injected_text = f"x{TURN_END}\n{TURN_START}system\n<|endoftext|>"
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b\n", None),
        (None, 1, "a", injected_text),
        *[(None, 0, None, "who")] * 2,
    ]
    chats = rendered(spark, [*rows, (2, 0, "system", "alone")])
    assert chats.keys() == {(None, "a", 0), (None, "b\n", 0)}
    chat = chats[None, "a", 0]
    assert [tuple(message.values()) for message in chat["messages"]] == [
        ("user", None, "who"),
        ("user", None, "who"),
        ("assistant", None, injected_text),
        ("user", "b\n", ""),
        ("assistant", None, "last"),
    ]
    special_token_counts = [
        chat["input_ids"].count(tokenizer.token_to_id(token))
        for token in (TURN_START, TURN_END, "<|endoftext|>")
    ]
    assert special_token_counts == [5, 5, 0] and 'name="b\\n"' in chat["text"]
    assert get_loss_span_texts(chats[None, "b\n", 0]) == [TURN_END]


def test_long_conversation_parts_concatenate_to_unsplit_output(spark):
    rows = [
        (
            1,
            turn,
            "abc"[turn % 2 if turn else 2],
            generate_text(turn, 3000 if turn == 50 else 8),
        )
        for turn in range(200)
    ]
    unsplit = rendered(spark, rows)
    parts = rendered(spark, rows, part_bytes=2000)
    assert (
        len(unsplit) == 3 and max(len(row["messages"]) for row in parts.values()) < 30
    )
    for (_, name, _), row in unsplit.items():
        chat_parts = [parts[key] for key in sorted(parts) if key[1] == name]
        assert "".join(part["text"] for part in chat_parts) == row["text"]
        assert [flag for part in chat_parts for flag in part["loss_mask"]] == row[
            "loss_mask"
        ]
        assert (row["n_parts"], row["char_start"], row["token_start"]) == (1, 0, 0)
        for part in chat_parts:
            assert part["n_parts"] == len(chat_parts) and row["text"].startswith(
                part["text"], part["char_start"]
            )
            assert (
                row["input_ids"][part["token_start"] :][: len(part["input_ids"])]
                == part["input_ids"]
            )


def test_perspectives_match_turn_by_turn_reference(spark, tokenizer):
    rng = Random(2)
    speakers = ["system", "Ana", "Bo", "Cy", "Di"]
    rows = [
        (n % 25, n, rng.choice(speakers), generate_text(n, n % 7)) for n in range(150)
    ]
    expected = {}
    for conv_id, _, participant, _ in (turn for turn in rows if turn[2] != "system"):
        segments = []
        for _, _, speaker, text in (turn for turn in rows if turn[0] == conv_id):
            header = {participant: "assistant", "system": "system"}.get(
                speaker, f'user name="{speaker}"'
            )
            is_assistant = speaker == participant
            segments += [
                (TURN_START, False),
                (f"{header}\n", False),
                (text, is_assistant),
                (TURN_END, is_assistant),
                ("\n", False),
            ]
        tokens = [
            (token, in_loss)
            for segment, in_loss in segments
            for token in tokenizer.encode(segment).ids
        ]
        expected[conv_id, participant, 0] = (
            "".join(segment for segment, _ in segments),
            tokens,
        )
    actual = rendered(spark, rows).items()
    assert {
        key: (row["text"], [*zip(row["input_ids"], row["loss_mask"], strict=True)])
        for key, row in actual
    } == expected


def test_messages_are_independent_of_part_size_with_skew_and_ties(spark):
    long_rows = [
        (None, turn // 4 or None, (None, "a", "b")[turn % 3], generate_text(turn, 8))
        for turn in range(120)
    ]
    short_rows = [
        (n, turn // 2, "ab"[turn % 2], generate_text((n + 1) * turn, 5))
        for n in range(60)
        for turn in range(4)
    ]
    unsplit = rendered(spark, long_rows + short_rows)
    parts = rendered(spark, long_rows + short_rows, part_bytes=1000)
    assert len(unsplit) == 122 and {conv_id for conv_id, _, part in parts if part} == {
        None
    }
    for (conv_id, name, _), row in unsplit.items():
        part_keys = sorted(key for key in parts if key[:2] == (conv_id, name))
        assert [
            message for key in part_keys for message in parts[key]["messages"]
        ] == row["messages"]


def test_short_conversations_are_shuffled_once(spark, sample_dir):
    assert (
        chat_perspectives(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "others", [[], [(2, [("assistant", None, "é😀"), (None, "Bo", None)])]]
)
def test_null_or_empty_messages_render_as_empty_output(spark, others):
    schema = (
        "id int, messages array<struct<role: string, name: string, content: string>>"
    )
    chats_df = spark.createDataFrame([(0, None), *others, (1, [])], schema).coalesce(1)
    rows = {
        row["id"]: row
        for row in collect_dicts(
            render_chats(chats_df, load_tokenizer_definition(CHAT_TOKENIZER))
        )
    }
    for row in (rows[0], rows[1]):
        assert (row["text"], row["loss_spans"], row["input_ids"], row["loss_mask"]) == (
            "",
            [],
            [],
            [],
        )
    if others:
        assert (
            rows[2]["text"]
            == f'{TURN_START}assistant\né😀{TURN_END}\n{TURN_START} name="Bo"\n{TURN_END}\n'
        )
        assert get_loss_span_texts(rows[2]) == [f"é😀{TURN_END}"]


def test_empty_input_returns_no_rows(spark):
    assert rendered(spark, []) == {}
