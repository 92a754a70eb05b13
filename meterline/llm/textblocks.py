"""Vectorised reading of Arrow text batches: bytes, words and word shingles.

Tasks cut each Arrow batch into blocks of about a megabyte of text, so that the
working arrays stay small however long the batch is. A text is never cut: one
longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
PADDING = "   "

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[ord("A"):ord("Z") + 1] += 32


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection, so distinct values stay distinct)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tallied(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)
    return values[first], np.diff(first, append=len(values))


def multipliers(start: int, count: int) -> np.ndarray:
    """Fixed odd 64-bit multipliers number ``start`` and on."""
    return mix(np.arange(start + 1, start + count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


BYTE_VALUES = mix(np.arange(1000, 1256, dtype=np.uint64))
PLACES = multipliers(0, 256)
STEPS = multipliers(1 << 40, 16)


class TextBlock(NamedTuple):
    """The bytes of some texts; text i is ``data[offsets[i]:offsets[i + 1]]`` and ends in three added spaces."""

    data: np.ndarray
    offsets: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per byte, for each text."""
        return np.add.reduceat(values, self.offsets[:-1])


class Words(NamedTuple):
    """The words of a block: 64-bit hashes in order, byte ranges, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text; every row comes once."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> TextBlock:
    """The UTF-8 bytes of an array of texts; a null counts as an empty text."""
    large = pa.large_string()
    padded = pc.binary_join_element_wise(pc.fill_null(texts.cast(large), ""), pa.scalar(PADDING, large), pa.scalar("", large))
    offsets = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:padded.offset + len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return TextBlock(data, offsets - offsets[0])


def words(block: TextBlock, fold: np.ndarray = LOWER_CASE, parting: np.ndarray = WHITE_SPACE) -> Words:
    """Words of every text: runs of bytes that don't part words, hashed after ``fold`` maps each byte."""
    solid = ~parting[block.data]
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    if len(solid) and solid[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, block.offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends, bounds)
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    longest = int(lengths.max())
    places = PLACES if longest <= len(PLACES) else multipliers(0, longest)
    values = BYTE_VALUES[fold][block.data[solid]] * places[place]
    return Words(mix(np.add.reduceat(values, first)), starts, ends, bounds)


def shingles(found: Words, width: int, whole_if_fewer: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and the position of each run's first word.

    With ``whole_if_fewer``, a text of one to ``width - 1`` words gives its whole sequence as one run.
    """
    count = len(found.hashes)
    last = np.repeat(found.bounds[1:], found.counts)
    at = np.arange(count)
    value = np.zeros(count, np.uint64)
    padded = np.concatenate((found.hashes, np.zeros(width, np.uint64)))
    for j in range(width):
        value += np.where(at + j < last, padded[j:j + count], np.uint64(0)) * STEPS[j]
    keep = at + width <= last
    if whole_if_fewer:
        keep |= (at == np.repeat(found.bounds[:-1], found.counts)) & (last - at < width)
    return mix(value[keep]), at[keep]
