"""Finding and hashing the words of many texts at once, with numpy inside a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from carbontally.llm.columns import WHITE_SPACE

# Working arrays take some fifty times the bytes of the texts behind them.
BATCH_BYTES = 256 * 1024

IS_NON_WHITESPACE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])
# Any byte of a character beyond ASCII counts as part of a letter.
IS_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_HASH_BASE = 0x9E3779B97F4A7C15


def iter_text_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """The texts in UTF-8, null as empty, in lists that end once they reach :data:`PORTION_BYTES`."""
    portion, size = [], 0
    for text in texts.cast(pa.large_binary()):
        portion.append(text.as_py() or b"")
        size += len(portion[-1])
        if size >= BATCH_BYTES:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def map_text_batches(
    text: Column, result_type: str, compute: Callable[[list[bytes]], pa.Array]
) -> Column:
    """A column with one value for each text, computed a portion at a time."""

    @F.arrow_udf(result_type)
    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(portion) for portion in iter_text_batches(texts)]
        )

    return per_text(text)


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial hashes of any spans of a sequence, each in constant time. Equal spans hash alike in any sequence."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])
        self._to_end = powers[::-1]
        self._from_end = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts])
            * self._to_end[starts]
            * self._from_end
        )


class WordSpans:
    """The words of several texts, as the spans ``starts`` to ``ends`` of one ``buffer``.

    ``counts`` has the number of words in each text, and ``text`` the number of the text that each word is in.
    """

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray = IS_NON_WHITESPACE):
        self.buffer = b" ".join([b"", *texts, b""])
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        edges = np.flatnonzero(np.diff(word_bytes.take(self.bytes))) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.counts = np.diff(
            np.searchsorted(
                self.starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
            )
        )
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self._spans = RollingHash(self.bytes)

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first bytes."""
        ends = (
            self.ends
            if first_bytes is None
            else np.minimum(self.ends, self.starts + first_bytes)
        )
        return self._spans.of(self.starts, ends)
