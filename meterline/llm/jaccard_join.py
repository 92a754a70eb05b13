"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Documents link when they share at least a given percentage, 85 if none is given, of all
shingles of the two; shingles are four words wide unless told otherwise. The join
never lists the pairs of a group of copies:

1. Documents with equal sets become one set.
2. A set's rarest shingles are its keys; how rare one is follows from how common its words
   are, which a table of fixed size tells. Two linked sets share at least a known number of
   keys, so sets with fewer shared keys than that have no partner and drop out.
3. The rest meet in neighbourhoods around the least set of each shared key. A set stays away
   from those it has few keys in, as long as it still meets every set it can link with. Its
   text travels there compressed, which takes a fraction of the room of its shingles. A
   T-occurrence search then finds, for each set, those it shares enough shingles with: short
   inverted lists are merged by counting, and the longest ones are only probed for sets
   that can still reach the required overlap.
4. Links that join two groups are kept, and connected components give the classes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm.components import components
from meterline.llm.storage import stored
from meterline.llm.textblocks import BLOCK_BYTES, Words, blocks, shingles, tallied, text_bytes, words
from meterline.operators.joins import bounded_broadcast

WIDTH = 4
PERCENT = 85
#: A twentieth of a set's shingles are keys beyond those needed for one common key.
SPARE_KEYS = 20
#: Shingles a task gathers before it counts in how many of its documents each occurs.
COUNTED_AT_ONCE = 2_000_000
#: Frequent shingles are those in at least one of so many documents; at most this many times the mean set size exist.
FREQUENT_SHARE = 2_000
#: Words are counted in so many cells. A task reports the cells in which it counted at least this many.
WORD_CELLS, LEAST_REPORTED = 1 << 20, 8
#: Bits of the table that tells tasks which keys several sets may have; a full one only lets more keys pass.
MARKS = 1 << 27
#: Shingles searched together; larger neighbourhoods are split into pairs of blocks.
SEARCH_SIZE = 1_000_000
#: Compressed bytes of text that are unpacked together.
PACKED_BYTES = BLOCK_BYTES // 4
#: Longest lists set aside in a search, as a share of the required overlap.
LONG_LISTS = 0.05


def required(size: np.ndarray | int, percent: int = PERCENT) -> np.ndarray | int:
    """Shingles that a set of this size shares with any linked set."""
    return -(-percent * size // 100)


def least_common_keys(size: int, percent: int = PERCENT) -> int:
    """Keys that a set of this size shares with any linked set."""
    return min(required(size, percent), 1 + size // SPARE_KEYS)


def shingle_sets(found: Words, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles in order."""
    values, at = shingles(found, width, whole_if_fewer=True)
    bounds = np.searchsorted(at, found.bounds)
    return [tallied(values[a:b])[0] for a, b in zip(bounds, bounds[1:])]


def set_id(members: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True)


SUMMARY = "doc_id long, n_shingles long, set_id long, shingle long, cell long, n long"
LONGS = pa.int64()


def summaries(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, and rows that count a task's shingles found in several of its documents, and its words."""
    names = ["doc_id", "n_shingles", "set_id", "shingle", "cell", "n"]

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        count = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(count, LONGS)) for c in names], names=names)

    def counts(gathered: list[np.ndarray]) -> pa.RecordBatch:
        found, times = tallied(np.concatenate(gathered))
        often = times > 2
        return rows(shingle=pa.array(found[often].view(np.int64)), n=pa.array(times[often]))

    gathered: list[np.ndarray] = [np.empty(0, np.uint64)]
    cells = np.zeros(WORD_CELLS, np.int64)
    for batch in blocks(batches):
        found = words(text_bytes(batch.column("text")))
        sets = shingle_sets(found, width)
        yield rows(doc_id=batch.column("doc_id"), n_shingles=pa.array([len(s) for s in sets], LONGS),
                   set_id=pa.array([set_id(s) if len(s) else None for s in sets], LONGS))
        cells += np.bincount(cell_of(found), minlength=WORD_CELLS)
        gathered += sets
        if sum(map(len, gathered)) >= COUNTED_AT_ONCE:
            yield counts(gathered)
            gathered = gathered[:1]
    yield counts(gathered)
    often = np.flatnonzero(cells >= LEAST_REPORTED)
    yield rows(cell=pa.array(often, LONGS), n=pa.array(cells[often]))


def cell_of(found: Words) -> np.ndarray:
    """The cell in which each word is counted."""
    return (found.hashes % np.uint64(WORD_CELLS)).astype(np.int64)


def commonness(found: DataFrame) -> np.ndarray:
    """The binary logarithm of each cell's word count, rounded down; 0 for words that no task found common."""
    rows = found.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(WORD_CELLS, np.uint8)
    common[rows.column("cell").to_numpy()] = np.log2(rows.column("n").to_numpy())
    return common


def frequent_shingles(found: DataFrame) -> np.ndarray:
    """Shingles known to occur in a large share of the documents.

    They only decide which shingles serve as keys, so a missed one costs time, not links. As
    each document has its set size of them at most, their number is bounded by the mean set
    size times ``FREQUENT_SHARE``.
    """
    total = found.where("n IS NULL").count()
    often = found.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = often.where(F.col("n") >= max(8, total / FREQUENT_SHARE)).select("shingle").toArrow()
    return np.sort(rows.column("shingle").to_numpy().view(np.uint64))


def ordered_sets(batch: pa.RecordBatch, width: int, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct shingles in order, and their positions in order of how common their words are."""
    found = words(text_bytes(batch.column("text")))
    values, at = shingles(found, width, whole_if_fewer=True)
    sums = np.concatenate(([0], np.cumsum(common[cell_of(found)], dtype=np.int64)))
    rarity = sums[np.minimum(at + width, np.repeat(found.bounds[1:], found.counts)[at])] - sums[at]
    bounds = np.searchsorted(at, found.bounds)
    for a, b in zip(bounds, bounds[1:]):
        members, first = np.unique(values[a:b], return_index=True)
        yield members, np.argsort(rarity[a:b][first], kind="stable")


class Rarity(NamedTuple):
    """What orders shingles: those known to be frequent come last, the others by how common their words are."""

    frequent: np.ndarray
    common: np.ndarray


def marks(shingles: DataFrame) -> np.ndarray:
    """A table of ``MARKS`` bits, packed in bytes, with a bit set for each of ``shingles``."""
    place = F.pmod("shingle", F.lit(MARKS))
    bits = F.expr("bit_or(shiftleft(1L, bit))")
    rows = shingles.select(F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit")).groupBy("word").agg(bits.alias("bits")).toArrow()
    table = np.zeros(MARKS // 64, np.int64)
    table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint8)


def marked(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Whether each shingle's bit is set."""
    place = shingles % np.uint64(8 * len(table))
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def keys(docs: DataFrame, rarity: Rarity, width: int, percent: int, table: np.ndarray | None = None) -> DataFrame:
    """``shingle, set_id, size``: the keys of each distinct set, rare shingles first.

    With a ``table``, only the keys it marks, and none of a set that has too few of them for a link.
    """
    shared = docs.sparkSession.sparkContext.broadcast((*rarity, table))

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, common, table = shared.value
        seen: set[int] = set()
        for batch in blocks(batches):
            chosen, ids, sizes = [], [], []
            for members, order in ordered_sets(batch, width, common):
                if not len(members) or (name := set_id(members)) in seen:
                    continue
                seen.add(name)
                size = len(members)
                members = members[order]
                often = np.append(frequent, 0)[np.searchsorted(frequent, members)] == members if len(frequent) else np.zeros(size, bool)
                count = size - required(size, percent) + least_common_keys(size, percent)
                picked = np.concatenate((members[~often], members[often]))[:count]
                if table is not None:
                    picked = picked[marked(table, picked)]
                    if len(picked) < least_common_keys(size, percent):
                        continue
                chosen.append(picked)
                ids.append(name)
                sizes.append(size)
            if chosen:
                times = [len(c) for c in chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(chosen).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), times)),
                     pa.array(np.repeat(np.array(sizes, np.int64), times))], names=["shingle", "set_id", "size"])

    return docs.select("text").mapInArrow(choose, "shingle long, set_id long, size long")


def shared_shingles(rows: DataFrame) -> DataFrame:
    """The keys that more than one set has, with the least of these sets as ``centre``."""
    ends = rows.groupBy("shingle").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("last"))
    return ends.where("centre < last").drop("last")


def few_enough_meetings(members: DataFrame, enough: Column) -> DataFrame:
    """``members`` without the neighbourhoods in which a set has few of its keys (``n``).

    Two linked sets have at least ``enough`` keys in common. Each may pass over less than half as
    many, so that at least one common key, and with it a neighbourhood, is left to both.
    """
    fewest_first = Window.partitionBy("set_id").orderBy("n", "centre")
    return members.withColumn("passed", F.sum("n").over(fewest_first)).where(2 * F.col("passed") >= enough).drop("passed")


def neighbourhoods(rows: DataFrame, percent: int) -> DataFrame:
    """``centre, i, j, set_id``: where the sets that may have partners meet.

    Any two linked sets share a key and so a centre. A neighbourhood with many shingles is
    split into blocks of which each pair meets.
    """
    enough = F.least(F.ceil(F.col("size") * percent / 100), 1 + F.floor(F.col("size") / SPARE_KEYS))
    # Copies in several tasks count more than once, which keeps a set or a meeting too many, never one too few.
    hopeful = rows.groupBy("set_id", "size").agg(F.count("*").alias("n")).where(F.col("n") >= enough)
    rows = stored(rows.join(hopeful.select("set_id"), "set_id"), "hopeful-keys")
    members = rows.join(shared_shingles(rows), "shingle").groupBy("centre", "set_id", "size").agg(F.count("*").alias("n"))
    members = stored(few_enough_meetings(members, enough), "neighbourhoods")
    extent = members.groupBy("centre").agg(F.ceil(F.sum("size") / SEARCH_SIZE).alias("parts"), F.count("*").alias("sets")).where("sets > 1")
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return members.join(extent, "centre").select("centre", "set_id", own.alias("own"), other.alias("other")).select(
        "centre", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id")


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each of some distinct sets, the first set of its group of linked ones (T-occurrence search)."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    postings = owners[order]
    first = np.flatnonzero(np.concatenate(([True], values[order][1:] != values[order][:-1])))
    lengths = np.diff(first, append=len(values))
    which = np.empty(len(values), np.int64)
    which[order] = np.repeat(np.arange(len(first)), lengths)
    group = np.arange(len(sets))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    for i in range(len(sets)):
        need = int(required(sizes[i], percent))
        lists = which[bounds[i]:bounds[i + 1]]
        lists = lists[lengths[lists] > 1]
        if len(lists) < need:
            continue
        lists = lists[np.argsort(lengths[lists])]
        aside = int(LONG_LISTS * need)
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside:]
        steps = lengths[short]
        places = np.repeat(first[short] - np.concatenate(([0], np.cumsum(steps)[:-1])), steps) + np.arange(int(steps.sum()))
        times = np.bincount(postings[places], minlength=len(sets))
        near = np.flatnonzero(times >= need - aside)
        near = near[(near > i) & (group[near] != group[i])]
        for n in long if len(near) else ():
            members = postings[first[n]:first[n] + lengths[n]]
            at = np.minimum(np.searchsorted(members, near), len(members) - 1)
            times[near] += members[at] == near
        partners = near[100 * times[near] >= percent * (sizes[i] + sizes[near] - times[near])]
        if len(partners):
            joined = np.unique(np.append(group[partners], group[i]))
            group[np.isin(group, joined)] = joined[0]
    return group


def links(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each neighbourhood, as ``a, b`` from a set to the first of its group.

    Rows come ordered by neighbourhood; whole neighbourhoods are searched together until they
    have about ``SEARCH_SIZE`` shingles.
    """
    def search(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        ids = np.array(list(sets), np.int64)
        group = linked(list(sets.values()), percent) if len(sets) > 1 else np.arange(len(sets))
        moved = group != np.arange(len(sets))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved], LONGS), pa.array(ids[group[moved]], LONGS)], names=["a", "b"])

    sets: dict[int, np.ndarray] = {}
    place, size = None, 0
    for batch in blocks(batches, "packed", PACKED_BYTES):
        texts = pa.array([zlib.decompress(packed.as_buffer()) for packed in batch.column("packed")], pa.large_string())
        found = shingle_sets(words(text_bytes(texts)), width)
        for *now, name, members in zip(*(batch.column(c).to_pylist() for c in ("centre", "i", "j", "set_id")), found):
            if now != place and size >= SEARCH_SIZE:
                yield search(sets)
                sets, size = {}, 0
            place = now
            if name not in sets:
                sets[name] = members
                size += len(members)
    if sets:
        yield search(sets)


def packed_texts(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each text compressed, with the id of its set."""
    for batch in blocks(batches):
        texts = batch.column("text")
        ids = [set_id(s) for s in shingle_sets(words(text_bytes(texts)), width)]
        packed = [zlib.compress(text.as_buffer() if text.is_valid else b"") for text in texts]
        yield pa.RecordBatch.from_arrays([pa.array(ids, LONGS), pa.array(packed, pa.binary())], names=["set_id", "packed"])


def similarity_classes(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document of ``docs`` (``doc_id``, ``text``).

    Texts link if they share ``percent`` of their shingles of ``width`` words. ``component_id`` is the least ``doc_id`` that links lead to, the document itself included.
    Null, empty and blank texts have no shingles and link with nothing. Repeated rows are
    copies of each other and each get their row. A null id is never the least one, and a text
    that only rows without an id have links with its exact copies alone. An empty table gives
    no rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(docs.mapInArrow(lambda b: summaries(b, width), SUMMARY), "shingle-counts")
    rows = found.where("n IS NULL").select("doc_id", "n_shingles", "set_id")
    rarity = Rarity(frequent_shingles(found), commonness(found))
    common = stored(shared_shingles(keys(docs, rarity, width, percent)).select("shingle"), "shared-shingles")
    meeting = neighbourhoods(stored(keys(docs, rarity, width, percent, marks(common)).join(common, "shingle"), "shared-keys"), percent)
    meeting = stored(meeting, "meetings")
    wanted = rows.join(meeting.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.join(bounded_broadcast(stored(wanted.select("doc_id"), "searched")), "doc_id", "left_semi")
    packed = texts.select("text").mapInArrow(lambda b: packed_texts(b, width), "set_id long, packed binary")
    place = ["centre", "i", "j"]
    met = meeting.join(packed, "set_id").repartition(*place).sortWithinPartitions(*place)
    edges = met.mapInArrow(lambda b: links(b, width, percent), "a long, b long")
    roots = components(edges).withColumnRenamed("node", "set_id")
    rows = rows.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row of each class of near-equal texts, with all columns: that with the least ``doc_id``.

    Classes are found by a key of each row, so ids may be missing or repeated: a row without an
    id is kept if its class has no id at all, and different texts with one id are all kept.
    Texts without words link with nothing and stay.
    """
    keyed = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-documents")
    classes = similarity_classes(keyed.select(F.col("__row").alias("doc_id"), "text"), width, percent).select(
        F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = keyed.select("__row", "doc_id").join(classes, "__row").groupBy("component_id").agg(first.alias("__row")).select("__row")
    return keyed.join(bounded_broadcast(stored(kept, "kept-documents")), "__row", "left_semi").select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-equal documents."""
    return similarity_classes(tables.read_table(spark, folder, "documents"))
