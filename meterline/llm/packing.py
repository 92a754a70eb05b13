"""Packing tokenized documents into training sequences with few gaps.

Documents become token ids; longer ones are cut into pieces of full length. The rest
is bin packing by a grouping genetic algorithm: crossover injects whole well-filled
sequences of another solution, sequences that hold the same pieces are dissolved, and
their other pieces are put back by best fit. Pieces are dealt evenly into problems of
a fixed size; several islands evolve each problem and exchange their elites.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm.storage import stored

CAPACITY = 1024
END_ID = 2
#: Pieces in one packing problem.
PROBLEM_SIZE = 2_000
ISLANDS, EPOCHS, POPULATION, CHILDREN = 3, 2, 4, 8
#: Problems an island's task evolves one after another, on average.
PROBLEMS_IN_A_TASK = 6
#: Sequences at least this full are injected as they are.
WELL_FILLED = 0.995
#: Words remembered with their ids; at this number a task forgets them all and starts again.
REMEMBERED = 1_000_000

PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: How the vocabulary parts text before merging bytes.
PARTS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The vocabulary's marker between texts, one id wherever it is written out, and that id.
MARKER, MARKER_ID = "<|endoftext|>", 50256
SPACE_RUN = re.compile(r"\s\s")


def id_bytes(ids: list[int]) -> bytes:
    """The ids as 32-bit numbers, little end first."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class Remembered(dict):
    """Little-endian 32-bit ids of text after a fixed beginning, filled as they are asked for."""

    def __init__(self, encode, beginning: str) -> None:
        self.encode, self.beginning = encode, beginning

    def __missing__(self, text: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[text] = id_bytes(self.encode(self.beginning + text))
        return ids


class Encoder:
    """Byte-pair encoding of the vocabulary ``byte_bpe_50k`` in a folder of tokenizer files.

    A single space or line feed between two other characters always begins a new part of the
    text, so words can be encoded, and remembered, one by one. Texts with runs of white space
    are encoded whole. The marker between texts parts a text in any case.
    """

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.whole = tiktoken.Encoding("byte_bpe_50k", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.first, self.spaced = Remembered(self.whole, ""), Remembered(self.whole, " ")
        self.line_feed, self.marker = id_bytes(self.whole("\n")), id_bytes([MARKER_ID])

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        return self.marker.join(map(self.part_ids, text.split(MARKER)))

    def part_ids(self, text: str) -> bytes:
        """The ids of a text without markers."""
        if SPACE_RUN.search(text):
            return id_bytes(self.whole(text))
        lines = []
        for line in text.split("\n"):
            first, *others = line.split(" ")
            lines.append(self.first[first] + b"".join(map(self.spaced.__getitem__, others)))
        return self.line_feed.join(lines)


@cache
def encoder(folder: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(folder)


def token_pieces(docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of every document (``doc_id``, ``text``): at most 1024 ids each, only the first one shorter."""
    end = id_bytes([END_ID])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder(folder).ids(text.as_py() or "") + end
                total = len(ids) // 4
                start, stop = 0, total % CAPACITY or CAPACITY
                piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop, piece = stop, stop + CAPACITY, piece + 1
            columns = zip(*rows)
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda b: cut(x for x in b if x.num_rows), PIECE_FIELDS)


def best_fit(lengths: list[int], bins: list[list[int]], loose: Iterable[int]) -> list[list[int]]:
    """Put the loose items, longest first, each where it leaves the least room."""
    room = sorted((CAPACITY - sum(lengths[i] for i in b), n) for n, b in enumerate(bins))
    for item in sorted(loose, key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        if at == len(room):
            bins.append([item])
            insort(room, (CAPACITY - lengths[item], len(bins) - 1))
        else:
            left, n = room.pop(at)
            bins[n].append(item)
            insort(room, (left - lengths[item], n))
    return bins


def fitness(lengths: list[int], bins: list[list[int]]) -> float:
    """Fewer bins first, then bins as unequally filled as can be, which leaves room in one place."""
    return -len(bins) + sum((sum(lengths[i] for i in b) / CAPACITY) ** 2 for b in bins) / (len(bins) + 1)


def crossed(lengths: list[int], one: list[list[int]], other: list[list[int]], rng: np.random.Generator) -> list[list[int]]:
    """A child of ``one`` with well-filled bins of ``other``; displaced items are put back by best fit."""
    full = [b for b in other if sum(lengths[i] for i in b) >= WELL_FILLED * CAPACITY and rng.random() < 0.5]
    taken = {i for b in full for i in b}
    kept, loose = [], []
    for b in one:
        clean = taken.isdisjoint(b)
        emptiest = sum(lengths[i] for i in b) < WELL_FILLED * CAPACITY and rng.random() < 0.3
        if clean and not emptiest:
            kept.append(list(b))
        else:
            loose += [i for i in b if i not in taken]
    return best_fit(lengths, [*map(list, full), *kept], loose)


def evolved(lengths: list[int], elites: list[list[list[int]]], seed: list[int]) -> list[list[int]]:
    """One island's best solution, starting from the elites it was sent."""
    rng = np.random.default_rng(seed)
    people = [*elites]
    if not people:
        people.append(best_fit(lengths, [], range(len(lengths))))
    while len(people) < POPULATION:
        early = rng.random(len(lengths)) < 0.3
        people.append(best_fit(lengths, best_fit(lengths, [], np.flatnonzero(early).tolist()), np.flatnonzero(~early).tolist()))
    people.sort(key=lambda p: -fitness(lengths, p))
    people = people[:POPULATION]
    least = -(-sum(lengths) // CAPACITY)
    for _ in range(CHILDREN):
        if len(people[0]) <= least:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        child = crossed(lengths, people[a], people[b], rng)
        people = sorted([*people, child], key=lambda p: -fitness(lengths, p))[:POPULATION]
    return people[0]


def as_bins(places: list[int]) -> list[list[int]]:
    """Bins from each item's bin number."""
    bins: list[list[int]] = [[] for _ in range(max(places) + 1)]
    for item, n in enumerate(places):
        bins[n].append(item)
    return bins


def evolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each island's best solution as one bin number per item."""
    for batch in batches:
        best = []
        for row in batch.select(["problem", "island", "lengths", "elites"]).to_pylist():
            bins = evolved(row["lengths"], [as_bins(e) for e in row["elites"]], [row["problem"], row["island"], len(row["elites"])])
            places = [0] * len(row["lengths"])
            for n, b in enumerate(bins):
                for item in b:
                    places[item] = n
            best.append(places)
        yield pa.RecordBatch.from_arrays([batch.column("problem"), batch.column("island"), batch.column("lengths"),
                                          pa.array(best, pa.list_(pa.int32()))], names=["problem", "island", "lengths", "places"])


def packed(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most 1024 ids without gaps."""
    full = pieces.where(F.col("length") == CAPACITY).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
    short = pieces.where(F.col("length") < CAPACITY)
    problems = max(1, round(short.count() / PROBLEM_SIZE))
    item = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    dealt = stored(short.withColumn("problem", F.monotonically_increasing_id() % problems)
                   .groupBy("problem").agg(F.sort_array(F.collect_list(item)).alias("items")), "packing-problems")
    solution = "problem long, island int, lengths array<long>, places array<int>"
    state = dealt.select("problem", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                         F.col("items.length").alias("lengths"), F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):
        solved = state.repartition(max(1, problems * ISLANDS // PROBLEMS_IN_A_TASK), "problem", "island").mapInArrow(evolve, solution)
        elites = solved.groupBy("problem").agg(F.first("lengths").alias("lengths"), F.collect_list("places").alias("elites"))
        if epoch < EPOCHS - 1:
            state = elites.select("problem", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "lengths", "elites")
    fewest = F.array_min(F.transform("elites", lambda p: F.struct(F.array_max(p).alias("bins"), p.alias("places"))))["places"]
    placed = dealt.join(elites.select("problem", fewest.alias("places")), "problem")
    rows = placed.select("problem", F.explode(F.arrays_zip("items", "places")).alias("x")).select(
        *(F.col(f"x.items.{c}").alias(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
        (F.col("problem") * F.lit(1 << 20) + F.col("x.places")).alias("sequence_id"))
    before = "sum(length) OVER (PARTITION BY sequence_id ORDER BY length, doc_id, piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return rows.withColumn("offset", F.coalesce(F.expr(before), F.lit(0)).cast("long")).unionByName(
        full.withColumn("offset", F.lit(0).cast("long")))


def packed_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document of ``docs`` (``doc_id``, ``text``) as pieces with their places in sequences.

    ``tokenizer_folder`` holds the vocabulary on every machine and defaults to the environment's
    TOKENIZER_DIR. A null text counts as empty and is a piece of one end token; repeated rows are
    packed each; an empty table gives no rows; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_folder or os.environ["TOKENIZER_DIR"]), "token-pieces")
    return packed(pieces)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed_documents(tables.read_table(spark, folder, "documents"))
