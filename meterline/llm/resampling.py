"""Importance resampling: draw the documents that look most like a target text collection.

Words, or runs of up to a few words, fall into hashed buckets. A bucket gains what it is
likelier in the target than in the corpus; a document weighs the sum of its features' gains.
Adding Gumbel noise to the weights and taking the highest scores draws documents without
replacement in proportion to their importance.

The cut between drawn and other documents is found by selection, not by a global sort: in
each round, the medians of the partitions, weighted by the keys left in them, give a pivot
that leaves a guaranteed share of the keys on the wrong side. Only the drawn ones are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm.storage import stored
from meterline.llm.textblocks import LOWER_CASE, TextBlock, blocks, text_bytes

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
LONGS = pa.int64()
#: Words are runs of digits, letters and non-ASCII characters.
PARTING = np.ones(256, bool)
PARTING[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: Bytes of a word that are hashed together with those of other words; the rest of a longer one is hashed by itself.
TOGETHER = 24
#: Keys whose median is taken together.
GROUP = 1_000_000
#: The keys in question are stored anew when only one in so many of the stored ones is left.
SHRUNK = 8


def crc_table() -> np.ndarray:
    """What each byte value does to a CRC-32 (polynomial 0xEDB88320)."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    return crc.astype(np.uint32)


CRC_TABLE = crc_table()


def crc_after(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each CRC-32 continued over the bytes ``data[start:end]``."""
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, TOGETHER).astype(np.int8), kind="stable")
    state, starts = ~crc[order], starts[order]
    longer = len(order) - np.cumsum(np.bincount(np.minimum(lengths, TOGETHER), minlength=TOGETHER + 1))
    for place in range(TOGETHER):
        n = longer[place]
        state[:n] = CRC_TABLE[(state[:n] ^ data[starts[:n] + place]) & 0xFF] ^ (state[:n] >> 8)
    result = np.empty_like(crc)
    result[order] = ~state
    for i in np.flatnonzero(lengths > TOGETHER):
        result[i] = zlib.crc32(data[ends[i] - lengths[i] + TOGETHER:ends[i]].tobytes(), int(result[i]))
    return result


class Features(NamedTuple):
    """Buckets of all features, ordered by text; each text's first feature; each text's number of words."""

    buckets: np.ndarray
    bounds: np.ndarray
    words: np.ndarray


def features(block: TextBlock, buckets: int, longest: int) -> Features:
    """All runs of one to ``longest`` words of each text, joined by one space, as CRC-32 modulo ``buckets``."""
    data = LOWER_CASE[block.data]
    edges = np.flatnonzero(np.diff(PARTING[data].astype(np.int8), prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, block.offsets)
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(count)), count)
    runs = crc_after(np.zeros(len(starts), np.uint32), data, starts, ends)
    found, owners = [runs.copy()], [text]
    for width in range(1, longest):
        first = np.flatnonzero(text[:-width] == text[width:])
        spaced = crc_after(runs[first], np.array([0x20]), np.zeros(len(first), int), np.ones(len(first), int))
        runs[first] = crc_after(spaced, data, starts[first + width], ends[first + width])
        found.append(runs[first])
        owners.append(text[first])
    values, owner = np.concatenate(found), np.concatenate(owners)
    if longest > 1:
        order = np.argsort(owner, kind="stable")
        values, owner = values[order], owner[order]
    return Features((values % np.uint32(buckets)).astype(np.int64), np.searchsorted(owner, np.arange(len(count) + 1)), count)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of ``texts`` fall into each bucket; tasks add up their own before anything is shuffled."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in blocks(batches):
            total += np.bincount(features(text_bytes(batch.column("text")), buckets, longest).buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, LONGS), pa.array(total[held])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What each bucket adds to a weight: 1000 times the log ratio of its smoothed shares, rounded down."""
    s, t, size = corpus.astype(float), target.astype(float), len(corpus)
    ratios = (t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise of a document in thousandths, from a hash of its id; a null id counts as empty text."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(share)))


def weighed(docs: DataFrame, gain: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id, n_features, words, weight, score, row`` for every document; ``row`` tells repeated ones apart."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = features(text_bytes(batch.column("text")), len(shared.value), longest)
            sums = np.concatenate(([0], np.cumsum(shared.value[found.buckets])))[found.bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.bounds), LONGS), pa.array(found.words, LONGS), pa.array(np.diff(sums), LONGS)],
                names=["doc_id", "n_features", "words", "weight"])

    rows = docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_features long, words long, weight long")
    return rows.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumn("row", F.monotonically_increasing_id())


class Key(NamedTuple):
    """Place of a document in the draw: higher scores first, then smaller ids, then earlier rows."""

    score: int
    id: int
    row: int


def id_or_last() -> Column:
    """Ranks documents without an id after all others of their score."""
    return F.coalesce("doc_id", F.lit(2**63 - 1))


def comes_before(score: Column | np.ndarray, id: Column | np.ndarray, row: Column | np.ndarray, key: Key) -> Column | np.ndarray:
    """Which keys, given as columns or arrays, come strictly before ``key``."""
    return (score > key.score) | ((score == key.score) & ((id < key.id) | ((id == key.id) & (row < key.row))))


def medians(batches: Iterable[pa.RecordBatch], pivot: Key | None) -> Iterator[pa.RecordBatch]:
    """For every ``GROUP`` keys of a partition, the number and the median of those before and of those after ``pivot``."""
    def told(parts: list[np.ndarray]) -> Iterator[tuple[bool, int, int, int, int]]:
        keys = np.concatenate(parts, axis=1)
        early = comes_before(*keys, pivot) if pivot else np.ones(keys.shape[1], bool)
        late = ~early & ~(keys == np.array(pivot)[:, None]).all(axis=0) if pivot else ~early
        for before, side in ((True, keys[:, early]), (False, keys[:, late])):
            if n := side.shape[1]:
                middle = np.lexsort((side[2], side[1], -side[0]))[n // 2]
                yield before, n, *side[:, middle].tolist()

    def batch_of(parts: list[np.ndarray]) -> pa.RecordBatch:
        columns = zip(*told(parts)) if parts else ()
        arrays = [pa.array(c) for c in columns] or [pa.array([], pa.bool_())] + [pa.array([], LONGS)] * 4
        return pa.RecordBatch.from_arrays(arrays, names=["before", "n", *Key._fields])

    parts: list[np.ndarray] = []
    for batch in batches:
        parts.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(p.shape[1] for p in parts) >= GROUP:
            yield batch_of(parts)
            parts = []
    yield batch_of([p for p in parts if p.shape[1]])


def last_drawn(keys: DataFrame, wanted: int) -> Key:
    """The ``wanted``-th of ``keys`` (``score, id, row``), found by weighted medians of medians.

    Each round reads the keys still in question. At least a quarter of them are ruled out by
    it, usually half. They are stored anew whenever they have become few, so all rounds
    together read little more than the first few. The driver sees one median for each
    ``GROUP`` keys.
    """
    held = left = None
    first = last = pivot = None
    while True:
        asked = keys
        if first:
            asked = asked.where(F.col("score") <= first.score).where(~comes_before(*map(F.col, Key._fields), first._replace(row=first.row + 1)))
        if last:
            asked = asked.where(F.col("score") >= last.score).where(comes_before(*map(F.col, Key._fields), last))
        if held and left * SHRUNK <= held:
            keys = asked = stored(asked, "keys-in-question")
            held = left
        rows = asked.mapInArrow(lambda b, at=pivot: medians(b, at), "before boolean, n long, score long, id long, row long").collect()
        early = sum(r.n for r in rows if r.before)
        if pivot:
            if wanted == early + 1:
                return pivot
            if wanted <= early:
                last = pivot
            else:
                first, wanted = pivot, wanted - early - 1
        side = sorted(((Key(r.score, r.id, r.row), r.n) for r in rows if r.before == (pivot is None or last is pivot)),
                      key=lambda x: (-x[0].score, x[0].id, x[0].row))
        left = sum(n for _, n in side)
        held = held or left
        reached = np.cumsum([n for _, n in side])
        pivot = side[int(np.searchsorted(reached, left / 2))][0]


def ranked(drawn: DataFrame) -> DataFrame:
    """``drawn`` with ``rank``: sorted by ranges of keys, each range in a task of its own."""
    order = [F.desc("score"), id_or_last().asc(), F.asc("row")]
    placed = stored(drawn.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0] + [r.n for r in sizes])
    rows = [(r.part, int(start)) for r, start in zip(sizes, starts)]
    before = placed.sparkSession.createDataFrame(rows, "part long, earlier long")
    return placed.join(F.broadcast(before), part == before.part).withColumn(
        "rank", F.col("earlier") + F.col("place").bitwiseAND(2**33 - 1) + 1)


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
              longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document of ``docs``; ``rank`` is null where it is not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down:
    those that look most like the texts of ``target``, with noise. Null and empty texts have no
    features, weigh 0 and are never drawn unless ``least_words`` is 0. Ties go to the smaller
    id, documents without an id come last, and repeated rows are drawn one by one. An empty
    ``target`` counts as one with equal buckets; an empty ``docs`` gives no rows. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    rows = stored(weighed(docs, gain, longest, seed), "weighed-documents")
    able = F.col("words") >= least_words
    wanted = percent * rows.where(able).count() // 100
    result = ["doc_id", "n_features", "weight", "score", "rank"]
    if not wanted:
        return rows.withColumn("rank", F.lit(None).cast("long")).select(result)
    cut = last_drawn(rows.where(able).select("score", id_or_last().alias("id"), "row"), wanted)
    drawn = able & comes_before(F.col("score"), id_or_last(), F.col("row"), cut._replace(row=cut.row + 1))
    others = rows.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked(rows.where(drawn)).select(result).unionByName(others.select(result))


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, weighted by their likeness to the benchmark texts."""
    return resampled(tables.read_table(spark, folder, "documents"), tables.read_table(spark, folder, "benchmark"))
