"""Encode batches of texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hearthfeed.llm.spans import sizes_to_offsets, iter_text_slices

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_BYTES_REMEMBERED = 2**26
# The character that represents a space in a byte-level vocabulary.
_SPACE_MARKER = "Ġ"
_PROBE_TEXT = "It's  a\tprobe,\n\nof 12 <|words|>;\x0b\x0cÉté!\r\n x.y? "


def load_tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from `folder` (default: TOKENIZER_DIR). Tasks receive its content rather than a path."""
    with open(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
    ) as file:
        return file.read()


def make_encoder_factory(
    spark: SparkSession, definition: str, specials_as_text: bool = False
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get this job's encoder. Each Python worker reuses one, with its word cache."""
    # Workers cache broadcast values between tasks, so an encoder stored in the value is reused too.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], specials_as_text
            )
        return broadcast_state.value["encoder"]

    return get_encoder


class Encoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Tokenizers that mark word ends and drop whitespace encode a word the same way in any context, and byte-level
    tokenizers do the same for a word with its leading space. For these, ids are cached per word and only cache misses
    are tokenized, which is several times faster. With `specials_as_text`, special tokens are encoded as plain text.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text

        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self._keeps_spaces = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not self.tokenizer.normalizer
        )
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            is_word_boundary = (
                token.startswith(_SPACE_MARKER)
                if self._keeps_spaces
                else suffix and token.endswith(suffix)
            )
            self._is_marked[token_id] = bool(is_word_boundary)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        special_tokens = self.tokenizer.get_added_tokens_decoder().values()
        probe_texts = pa.array(
            [_PROBE_TEXT, *(f"a {special} b{special}c" for special in special_tokens)]
        )
        self.by_word = bool(suffix or self._keeps_spaces) and self._encode_by_word(
            probe_texts
        ) == self._encode_whole(probe_texts)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the uint32 token ids of each text. A null text yields an empty list."""
        texts = texts.fill_null("")
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.StringArray) -> pa.ListArray:
        encoded_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in iter_text_slices(texts):
            ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            values = np.fromiter(chain.from_iterable(ids), np.uint32)
            encoded_batches.append(
                pa.ListArray.from_arrays(sizes_to_offsets(list(map(len, ids))), values)
            )
        return pa.concat_arrays(encoded_batches)

    def _encode_by_word(self, texts: pa.StringArray) -> pa.ListArray:
        if self._keeps_spaces:
            words = _split_byte_level_words(texts)
            distinct_words = words.flatten().dictionary_encode()
            return _concat_by_group(
                words,
                self._look_up(distinct_words.dictionary).take(distinct_words.indices),
            )
        words = pc.ascii_split_whitespace(texts)
        distinct_words = words.flatten().dictionary_encode()
        # Split off punctuation after a letter: it starts a new token anyway, and would inflate the distinct word count.
        spaced_words = pc.replace_substring_regex(
            distinct_words.dictionary, "([a-z])([.,;:!?])$", r"\1 \2"
        )
        parts = pc.ascii_split_whitespace(spaced_words)
        distinct_parts = parts.flatten().dictionary_encode()
        word_ids = _concat_by_group(
            parts, self._look_up(distinct_parts.dictionary).take(distinct_parts.indices)
        )
        return _concat_by_group(words, word_ids.take(distinct_words.indices))

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        """Return the ids of distinct words via the cache. Common words appear early, so a full cache never evicts."""
        # Build the hash table on the few requested words and probe it with the many cached ones.
        match_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(uncached_words)])
        if (
            self._known_words.nbytes + uncached_words.nbytes + ids.nbytes
            <= _BYTES_REMEMBERED
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode alphabetic words in joined batches, then split the ids on each word's boundary token (first or last)."""
        prefix, separator = (" ", "") if self._keeps_spaces else ("", " ")
        is_alpha = pc.match_substring_regex(words, f"^{prefix}[A-Za-zÀ-ÖØ-öø-ÿ]+$")
        alpha_words = words.filter(is_alpha)
        other_words = words.filter(pc.invert(is_alpha))
        joined_batches = pa.array(
            map(separator.join, batched(alpha_words.to_pylist(), _WORDS_PER_CALL)),
            pa.string(),
        )
        ids = self._encode_whole(joined_batches).flatten()
        boundaries = np.flatnonzero(self._is_marked[ids.to_numpy()])
        if len(boundaries) != len(alpha_words):
            return self._encode_whole(words)
        offsets = (
            np.append(boundaries, len(ids))
            if self._keeps_spaces
            else np.append(0, boundaries + 1)
        )
        encoded = pa.concat_arrays(
            [self._encode_whole(other_words), pa.ListArray.from_arrays(offsets, ids)]
        )
        return encoded.take(pc.subtract(pc.rank(is_alpha, tiebreaker="first"), 1))


def _split_byte_level_words(texts: pa.StringArray) -> pa.ListArray:
    """Split texts at guaranteed byte-level token boundaries: visible ASCII before a space, or a-z before `.` or `,`."""
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (before > ord(" ")) & (before <= ord("~")) & (after == ord(" "))
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words.cast(pa.string())
    )


def _concat_by_group(groups: pa.ListArray, members: pa.ListArray) -> pa.ListArray:
    """Concatenate the lists in `members` within each group. `members` has one list per flattened element of `groups`."""
    return pa.ListArray.from_arrays(
        members.offsets.take(groups.offsets), members.values
    )
