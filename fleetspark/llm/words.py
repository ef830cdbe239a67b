"""Vectorized tokenization and word hashing for Arrow arrays of text.

A hash depends only on the word's bytes, so it is deterministic across tasks.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = " \t\n\x0b\x0c\r"
SPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_SLICE_BYTES = 256 * 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


class Ragged(NamedTuple):
    """A ragged array in which text ``i`` has the sequence ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The length of each text's sequence."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def part(self, text_slice: slice) -> "Ragged":
        """Return the sequences for a contiguous slice of texts."""
        bounds = self.bounds[text_slice.start : text_slice.stop + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping one sequence per text."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.bounds))

    def distinct(self) -> "Ragged":
        """Return each text's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        first_idx = run_starts(values, self.owners)
        return Ragged(values[first_idx], np.searchsorted(first_idx, self.bounds))

    def to_arrow(self) -> pa.ListArray:
        """Convert sequences of hashes to an ``array<bigint>`` column."""
        return to_list_array(self.bounds, self.values.view(np.int64))


class HashIndex:
    """A lookup index over sorted, distinct ``known`` hashes. Fastest when most lookups miss."""

    def __init__(self, known: np.ndarray):
        self._known = known
        self._occupied = np.zeros(1 << (8 * len(known) + 1024).bit_length(), dtype=bool)
        self._occupied[self._slots(known)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._occupied) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each match in ``hashes`` and its index in ``known``."""
        candidate_idx = np.flatnonzero(self._occupied[self._slots(hashes)])
        known_idx = (
            np.searchsorted(self._known, hashes[candidate_idx], side="right") - 1
        )
        is_match = self._known[known_idx] == hashes[candidate_idx]
        return candidate_idx[is_match], known_idx[is_match]


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list column whose rows are the values between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_binary(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack the values between consecutive bounds into the rows of an Arrow binary column."""
    buffers = map(pa.py_buffer, ((values.itemsize * bounds).astype(np.int32), values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, *buffers])


def unpack_binary(column: pa.Array, dtype: str) -> Ragged:
    """Unpack a column built by :func:`pack_binary` into values of the given NumPy ``dtype``."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return Ragged(
        values, counts_to_bounds(pc.binary_length(column).to_numpy() // values.itemsize)
    )


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    """Build an Arrow struct column with the given fields, in order."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices that fit ``target_size``, excluding each one's last item."""
    bounds = [
        *run_starts(counts_to_bounds(sizes)[:-1] // target_size).tolist(),
        len(sizes),
    ]
    return (slice(start, end) for start, end in pairwise(bounds))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with about ``target_bytes`` of ``text``. The default fits a CPU cache."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``batch_size`` rows. Only the last may be smaller."""
    pending, pending_rows = [], 0
    for batch in batches:
        while pending_rows + len(batch) >= batch_size:
            yield pa.concat_batches([*pending, batch[: batch_size - pending_rows]])
            batch = batch[batch_size - pending_rows :]
            pending = []
            pending_rows = 0
        pending.append(batch)
        pending_rows += len(batch)
    if pending_rows:
        yield pa.concat_batches(pending)


class Words:
    """Tokenizes texts into words: maximal runs of bytes that contain no ``separators``.

    A run of ``marks`` is a separate word, and a null text has no words. ``data`` holds the UTF-8
    bytes of all texts, each followed by a newline. ``starts`` and ``ends`` are the word offsets
    into ``data``, and ``origins`` are the text offsets.
    """

    def __init__(self, texts: pa.Array, separators: str = WHITESPACE, marks: str = ""):
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.origins = counts_to_bounds(pc.binary_length(lines).to_numpy())
        self._padded = np.zeros(self.origins[-1] + 8, dtype=np.uint8)
        self.data = self._padded[:-8]
        self.data[:] = np.frombuffer(lines.buffers()[2], np.uint8, len(self.data))
        self.starts, self.ends = true_runs(~self.is_any_of(separators + marks))
        if marks:
            starts, ends = true_runs(self.is_any_of(marks))
            self.starts = np.sort(np.concatenate((self.starts, starts)), kind="stable")
            self.ends = np.sort(np.concatenate((self.ends, ends)), kind="stable")
        self.bounds = np.searchsorted(self.starts, self.origins)

    def is_any_of(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes in ``data`` that match any of the ASCII ``characters``."""
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), dtype=bool)

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Hash each word, or its first ``prefix_bytes`` bytes, reading eight bytes at a time."""
        blocks = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        heads = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads) + lengths.view(np.uint64)

        long_word_idx = np.flatnonzero(lengths > 8)
        counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, counts)
        offsets = 8 * ranges(np.ones_like(counts), counts)
        tails = blocks[self.starts[word_idx] + offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        np.add.at(hashes, word_idx, mix64(mix64(tails) + offsets.view(np.uint64)))
        return Ragged(hashes, self.bounds)

    def code_points(self, offsets: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.origins[text_idx]
        extra_bytes = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, text_starts
        )
        return offsets - text_starts - extra_bytes


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine several hash columns into one hash per row. Column order matters."""
    combined = columns[0].copy()
    for column in columns[1:]:
        combined *= _GOLDEN_GAMMA
        combined += column
    return mix64(combined)


def hash_ngrams(words: Ragged, offsets: Sequence[int]) -> Ragged:
    """Hash the words at ascending ``offsets`` from each position, without crossing text boundaries.

    ``range(5)`` gives five-word shingles, and offsets with gaps give spaced seeds.
    """
    max_offset = offsets[-1]
    length = max(len(words.values) - max_offset, 0)
    hashes = combine_hashes(
        [words.values[offset : offset + length] for offset in offsets]
    )
    counts = np.maximum(words.counts - max_offset, 0)
    return Ragged(hashes[ranges(words.bounds[:-1], counts)], counts_to_bounds(counts))
