"""Batches of texts as flat numpy arrays, for the work inside tasks.

A task takes its texts in slices of about half a megabyte. A text is never cut, so a task's memory
is a small multiple of that, or of its longest text. A null text reads as an empty one.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
# What a row counts beyond its text, which limits a slice to about 8,000 rows.
_ROW_OVERHEAD_BYTES = 64

BLANK, PUNCTUATION, SYMBOL, DIGIT, MARK, UPPER, LETTER = range(7)


def _build_character_classes() -> np.ndarray:
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    kinds = np.full(len(characters), SYMBOL, np.uint8)
    kinds[[ord(sign) for sign in ".,;:?!'\"()-–—‘’“”«»¿¡…、。，！？"]] = PUNCTUATION
    kinds[
        [code for code in range(0x10000) if unicodedata.category(chr(code))[0] == "M"]
    ] = MARK
    kinds[np.strings.isspace(characters)] = BLANK
    kinds[np.strings.isdigit(characters)] = DIGIT
    letters = np.strings.isalpha(characters)
    kinds[letters] = LETTER
    kinds[letters & np.strings.isupper(characters)] = UPPER
    return kinds


# The kind of every code point. Words consist of the kinds from DIGIT on.
CHARACTER_CLASSES = _build_character_classes()


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Consecutive row ranges that hold about ``slice_bytes`` of text each."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    firsts = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1))
    return (
        slice(first, stop) for first, stop in pairwise([*firsts.tolist(), len(texts)])
    )


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that applies ``compute`` to slices of a text column."""

    @F.arrow_udf(return_type)
    def by_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_text_slices(texts, slice_bytes):
                yield compute(texts[rows])

    # The result is deterministic, but this keeps Catalyst from computing it again for a filter.
    return by_slices.asNondeterministic()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each integer (one step of SplitMix64)."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """For each item its position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of ``values`` as one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class Words:
    """The words of several texts. Those of text ``i`` are numbered from ``offsets[i]``."""

    offsets: np.ndarray
    lengths: np.ndarray
    running_sums: np.ndarray

    def hashes(self, first: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its ``first`` characters."""
        starts = lengths_to_offsets(self.lengths)[:-1]
        lengths = self.lengths if first is None else np.minimum(self.lengths, first)
        return splitmix64(
            self.running_sums[starts + lengths] - self.running_sums[starts]
        )

    def spaced(self, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """The words' positions and the texts' offsets in a layout with ``gap`` free places after each text."""
        positions = np.arange(len(self.lengths)) + gap * offsets_to_row_indices(
            self.offsets
        )
        return positions, self.offsets + gap * np.arange(len(self.offsets))


@dataclass(frozen=True)
class Flat:
    """Texts laid end to end, each after one space. That space of text ``i`` is at ``offsets[i]``."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, parts: list[bytes]) -> "Flat":
        """One code per byte."""
        return cls(
            np.frombuffer(b" ".join([b"", *parts]), np.uint8),
            lengths_to_offsets([len(part) + 1 for part in parts]),
        )

    @classmethod
    def of_characters(cls, texts: pa.Array, lower: bool) -> "Flat":
        """One code per code point. Bytes that are not UTF-8 read as the replacement character."""
        parts = [part.decode(errors="replace") for part in to_utf8_bytes(texts)]
        parts = [part.lower() for part in parts] if lower else parts
        codes = np.frombuffer(" ".join(["", *parts]).encode("utf-32-le"), np.uint32)
        return cls(codes, lengths_to_offsets([len(part) + 1 for part in parts]))

    def words(self, in_word: np.ndarray) -> Words:
        """The runs of codes that ``in_word`` marks, with a random factor for each position in a word."""
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        lengths = ends - starts
        factors = splitmix64(np.arange(lengths.max(initial=0)))
        terms = factors.take(offsets_to_positions(lengths_to_offsets(lengths)))
        terms *= self.codes[in_word] + np.uint32(1)
        running_sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=running_sums[1:])
        return Words(np.searchsorted(starts, self.offsets), lengths, running_sums)
