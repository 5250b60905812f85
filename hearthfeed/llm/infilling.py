"""Apply and losslessly invert the fill-in-the-middle (FIM) transform on training documents.

Each text is split at two random positions. A sentinel is inserted before each segment in a bytearray, giving
`<P>prefix<M>middle<S>suffix`, and one rotation of two adjacent blocks then moves the middle to the end.
A rotation is three in-place reversals and is undone by the opposite rotation. The transform needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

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

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_EXAMPLE_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "form": pa.string(),
        **dict.fromkeys(("units", "prefix_chars", "middle_chars"), pa.int64()),
    }
)


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: the percentage of documents to transform, the percentage of those in SPM order, and the sentinels."""

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("shares must lie between 0 and 100 percent")
        # Reject overlapping sentinels, which could combine with adjacent text to form a spurious sentinel.
        for (i, sentinel), (j, other) in product(enumerate(self.marks), repeat=2):
            if (i != j and other in sentinel) or any(
                other.startswith(sentinel[offset:])
                for offset in range(1, len(sentinel))
            ):
                raise ValueError(f"the sentinel {other!r} can overlap {sentinel!r}")

    @property
    def marks(self) -> tuple[bytes, bytes, bytes]:
        return (
            self.prefix_mark.encode(),
            self.middle_mark.encode(),
            self.suffix_mark.encode(),
        )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transform to `text` and add the `form`, `units`, `prefix_chars` and `middle_chars` columns.

    `units` counts tokens, where a token is a run of ASCII letters or any other single character. Both split points
    fall on token boundaries. `form` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain'
    (unchanged text, with null segment lengths). The split points and form are derived from the SHA-256 of
    `<seed>:<doc_id>`, so reruns are deterministic and a different seed gives a new epoch.

    Every row is returned, and no text is truncated. Null text is treated as empty. Empty texts and texts that
    contain a sentinel stay plain. Equal split points give an empty middle. A null id is hashed as the empty string,
    rows with the same id get the same random values, and duplicate rows get the same result. Empty input gives
    empty output.
    """

    @F.arrow_udf(
        "text binary, form string, units long, prefix_chars long, middle_chars long"
    )
    def apply_infilling_udf(texts: pa.Array, digests: pa.Array) -> pa.Array:
        examples = []
        for text, digest in zip(texts, digests.to_pylist(), strict=True):
            random_values = np.frombuffer(digest, ">u4", 4).tolist()
            examples.append(
                apply_infilling(bytearray(text.as_py()), random_values, config)
            )
        return pa.array(examples, _EXAMPLE_TYPE)

    digest = F.unhex(
        F.sha2(
            F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")),
            256,
        )
    )
    wrapped_df = wrap_row(
        ensure_min_partitions(docs),
        example=apply_infilling_udf(to_utf8_bytes("text"), digest),
    )
    output_cols = {name: F.col("example")[name] for name in _EXAMPLE_TYPE.names}
    return unwrap_row(
        wrapped_df, **output_cols | {"text": output_cols["text"].cast("string")}
    )


def restore_order(
    examples: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Invert `fill_in_middle`, restoring each `text` byte for byte using only the `text` and `form` columns.

    Null text is treated as empty. The result is null if the form is null or unknown, or if the text does not contain
    each sentinel exactly once in that form's order. Every row is returned, and empty input gives empty output.
    """

    @F.arrow_udf("binary")
    def invert_infilling_udf(texts: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(texts, forms.to_pylist(), strict=True)
        return pa.array(
            [
                invert_infilling(bytearray(text.as_py()), form, config)
                for text, form in pairs
            ],
            pa.binary(),
        )

    return unwrap_row(
        wrap_row(examples, text=invert_infilling_udf(to_utf8_bytes("text"), "form")),
        text=F.col("text").cast("string"),
    )


def rotate_in_place(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap the blocks `buffer[start:pivot]` and `buffer[pivot:]` by reversing each and then both together."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[start:pivot], view[pivot:], view[start:]):
        block[:] = block[::-1]


def apply_infilling(
    buffer: bytearray, random_values: list[int], config: InfillingConfig
) -> tuple:
    """Apply the FIM transform to UTF-8 text in place, using four random integers.

    Returns the buffer, its form, its token count, and the prefix and middle lengths in characters.
    """
    is_char_start, is_token_start = _find_boundaries(buffer)
    boundaries = np.append(np.flatnonzero(is_token_start), len(buffer))
    num_tokens = len(boundaries) - 1
    sentinels = config.marks
    if (
        not buffer
        or random_values[2] % 100 >= config.percent
        or any(sentinel in buffer for sentinel in sentinels)
    ):
        return buffer, PLAIN, num_tokens, None, None

    middle_start, suffix_start = sorted(
        int(boundaries[value % len(boundaries)]) for value in random_values[:2]
    )
    for offset, sentinel in zip(
        (suffix_start, middle_start, 0), reversed(sentinels), strict=True
    ):
        buffer[offset:offset] = sentinel
    form = (
        SUFFIX_FIRST
        if random_values[3] % 100 < config.suffix_first_percent
        else PREFIX_FIRST
    )
    rotate_in_place(
        buffer,
        0 if form == SUFFIX_FIRST else len(sentinels[0]) + middle_start,
        len(sentinels[0]) + len(sentinels[1]) + suffix_start,
    )
    return (
        buffer,
        form,
        num_tokens,
        *map(
            np.count_nonzero,
            (is_char_start[:middle_start], is_char_start[middle_start:suffix_start]),
        ),
    )


def invert_infilling(
    buffer: bytearray, form: str | None, config: InfillingConfig
) -> bytearray | None:
    """Invert `apply_infilling` in place. Return None if the text is not valid output for `form`."""
    sentinels = config.marks
    if form == PLAIN:
        return buffer
    if any(buffer.count(sentinel) != 1 for sentinel in sentinels):
        return None
    prefix_start, middle_start, suffix_start = map(buffer.index, sentinels)
    if form == PREFIX_FIRST and 0 == prefix_start < suffix_start < middle_start:
        rotate_in_place(buffer, suffix_start, middle_start)
    elif form == SUFFIX_FIRST and 0 == suffix_start < prefix_start < middle_start:
        rotate_in_place(buffer, suffix_start, prefix_start)
    else:
        return None
    for offset, sentinel in sorted(
        ((buffer.index(sentinel), sentinel) for sentinel in sentinels), reverse=True
    ):
        del buffer[offset : offset + len(sentinel)]
    return buffer


def _find_boundaries(buffer: bytearray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the bytes that start a character and the bytes that start a token."""
    data = np.frombuffer(buffer, np.uint8)
    is_char_start = (data & 0xC0) != 0x80
    is_letter = (data | 0x20) - ord("a") < 26
    is_token_start = is_char_start.copy()
    is_token_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
    return is_char_start, is_token_start
