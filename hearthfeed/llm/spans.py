"""Vectorized splitting and hashing of words and lines, represented as offsets into a shared byte array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Word delimiters: space, and the ASCII range from tab to carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
MAX_SLICE_TEXTS = 4096
# Odd multiplier with well-mixed bits, used to advance a rolling hash by one word.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Split a binary column into slices of whole texts, small enough for their arrays to fit in the CPU cache."""
    buffer, buffered_bytes = [], 0
    for text in texts:
        buffer.append(text.as_py())
        buffered_bytes += len(buffer[-1])
        if buffered_bytes >= target_bytes or len(buffer) == MAX_SLICE_TEXTS:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values.astype(np.uint64) + ROLLING_HASH_BASE
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges of `data`. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """Return the number of spans from each span to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)

        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        span_idx = np.repeat(long_spans, tail_counts)
        tail_chunks = (
            uint64_view[self.starts[span_idx] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - chunk_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tail_chunks) + chunk_offsets.astype(np.uint64)),
            sizes_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes)


def find_word_spans(texts: Sequence[bytes]) -> Spans:
    data, text_offsets = _concat_texts(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
    )
    return Spans(data, starts, ends, np.searchsorted(starts, text_offsets))


def find_line_spans(texts: Sequence[bytes]) -> Spans:
    """Split texts on line feeds, keeping empty lines. Offsets are comparable with those of `find_word_spans`."""
    data, text_offsets = _concat_texts(texts)
    ends = np.flatnonzero(data == 0x0A)
    starts = np.concatenate([[0], ends + 1])[:-1]
    return Spans(data, starts, ends, np.searchsorted(starts, text_offsets))


def _concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    # Pad with spaces so that an 8-byte read from any text offset stays in bounds.
    data = np.frombuffer(b"\n".join([*texts, b" " * 8]), np.uint8)
    return data, sizes_to_offsets([len(text) + 1 for text in texts])
