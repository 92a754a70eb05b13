"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is toxic if at least one of its sentences is: sentence chances are combined
by noisy-or, with a leak for labels that no sentence explains. Training from document
labels then also tells which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm.sampling import within_budget
from meterline.llm.textblocks import (
    BYTE_VALUES,
    LOWER_CASE,
    PLACES,
    TextBlock,
    Words,
    blocks,
    fold_of,
    mix,
    tallied,
    text_bytes,
    words,
)
from meterline.operators.joins import bounded_broadcast

BUCKETS = 1 << 18
#: Besides the whole word, its first so many bytes are features: they hold the stem of inflected and joined words.
STEMS = (3, 4, 5, 6, 7)
KINDS = 1 + len(STEMS)
#: Characters of training text for each of the two labels.
SAMPLE_CHARACTERS = 8_000_000
#: A feature can get a weight if at least this many sampled documents have it ...
LEAST_DOCUMENTS = 10
#: ... and toxic documents have it this many times as often as others.
LEAST_LIFT = 1.5
STEPS, RATE, SPARSITY = 150, 0.1, 2e-4
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2

#: Words are runs of letters, digits and non-ASCII characters.
NOT_IN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class Sentences(NamedTuple):
    """Feature buckets of each word, each sentence's first word, and each text's first sentence (with the end added)."""

    buckets: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray


def word_features(block: TextBlock, found: Words) -> np.ndarray:
    """A row of buckets for each word; a word not longer than a stem has the spare bucket in its place."""
    buckets = np.full((len(found.hashes), KINDS), BUCKETS, np.int32)
    buckets[:, 0] = found.hashes % np.uint64(BUCKETS)
    lengths = found.ends - found.starts
    values, stem = BYTE_VALUES[LOWER_CASE], np.zeros(len(lengths), np.uint64)
    for place in range(STEMS[-1]):
        stem += values[block.data[found.starts + np.minimum(place, lengths - 1)]] * PLACES[place]
        if place + 1 in STEMS:
            longer = lengths > place + 1
            buckets[longer, 1 + STEMS.index(place + 1)] = mix(stem[longer] + np.uint64(place)) % np.uint64(BUCKETS)
    return buckets


def sentences(block: TextBlock) -> Sentences:
    """The sentences that have a word; ``spans`` holds their first and last byte positions."""
    found = words(block, parting=NOT_IN_WORDS)
    passed = np.cumsum(ENDS_SENTENCE[block.data])[found.starts] if len(found.starts) else found.starts
    rows = found.rows
    new = np.ones(len(rows), bool)
    new[1:] = (passed[1:] != passed[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(new)
    lasts = np.append(starts[1:], len(rows))[: len(starts)] - 1
    spans = np.stack([found.starts[starts], found.ends[lasts]], axis=1)
    bounds = np.searchsorted(rows[starts], np.arange(len(found.bounds)))
    return Sentences(word_features(block, found), starts, bounds, spans)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``, zero where that is empty."""
    return np.diff(np.concatenate(([0.0], np.cumsum(values)))[bounds])


class Model(NamedTuple):
    """Log-odds of each word bucket, of any sentence, and the chance of a toxic label without a toxic sentence."""

    weights: np.ndarray
    bias: float
    leak: float

    def sentence_chances(self, found: Sentences) -> np.ndarray:
        if not len(found.starts):
            return np.empty(0)
        odds = self.bias + np.add.reduceat(self.weights[found.buckets].sum(axis=1, dtype=np.float64), found.starts)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def chances(self, found: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """The noisy-or of each text, and each sentence's own chance."""
        each = self.sentence_chances(found)
        innocent = segment_sums(np.log1p(-np.minimum(each, 1 - 1e-12)), found.bounds)
        return 1 - (1 - self.leak) * np.exp(np.minimum(innocent, 0)), each


def gathered(batches: Iterable[pa.RecordBatch]) -> Sentences:
    """The sentences of several batches as those of one; their spans are left out."""
    parts = [sentences(text_bytes(batch.column("text"))) for batch in blocks(batches)]
    starts, bounds, words_before, sentences_before = [], [np.zeros(1, np.int64)], 0, 0
    for part in parts:
        starts.append(part.starts + words_before)
        bounds.append(part.bounds[1:] + sentences_before)
        words_before += len(part.buckets)
        sentences_before += len(part.starts)
    return Sentences(np.concatenate([p.buckets for p in parts]), np.concatenate(starts), np.concatenate(bounds), np.empty((0, 2)))


def fitted(toxic: np.ndarray, emphasis: np.ndarray, found: Sentences) -> Model:
    """Maximum likelihood by gradient steps (Adam).

    A word can only make a sentence more toxic, and its weight is taxed: most weights end at zero.
    """
    rate = float((toxic * emphasis).sum() / max(emphasis.sum(), 1e-9)) if len(toxic) else 0.0
    if not 0 < rate < 1 or not len(found.starts):
        return Model(np.zeros(BUCKETS + 1, np.float32), -20.0, min(max(rate, 0.0), 1.0))
    words_in = np.diff(found.starts, append=len(found.buckets))
    sentence_of_word = np.repeat(np.arange(len(found.starts), dtype=np.int32), words_in)
    text_of_sentence = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(found.bounds))
    times = np.zeros((2, BUCKETS + 1))
    for kind in range(KINDS):
        once, _ = tallied(text_of_sentence[sentence_of_word].astype(np.int64) * (BUCKETS + 1) + found.buckets[:, kind])
        label = toxic[once // (BUCKETS + 1)]
        for value in (0, 1):
            times[value] += np.bincount(once[label == value] % (BUCKETS + 1), minlength=BUCKETS + 1)
    texts = np.bincount(toxic, minlength=2)
    telling = times[1] * texts[0] >= LEAST_LIFT * times[0] * texts[1]
    telling[BUCKETS] = False
    kept = np.flatnonzero(telling & (times.sum(axis=0) >= LEAST_DOCUMENTS))
    column_of = np.full(BUCKETS + 1, -1, np.int32)
    column_of[kept] = np.arange(len(kept))
    columns, owners = [], []
    for kind in range(KINDS):
        column = column_of[found.buckets[:, kind]]
        columns.append(column[column >= 0])
        owners.append(sentence_of_word[column >= 0])
    column, sentence = np.concatenate(columns), np.concatenate(owners)
    del columns, owners, sentence_of_word
    state = np.concatenate((np.zeros(len(kept)), [-6.0, np.log(rate / 2 / (1 - rate / 2))]))
    mean, square = np.zeros_like(state), np.zeros_like(state)
    share = emphasis / emphasis.sum()
    for step in range(1, STEPS + 1):
        logit = state[-2] + np.bincount(sentence, state[:-2][column], len(found.starts))
        each = np.exp(-np.logaddexp(0, -logit))
        leak = 1 / (1 + np.exp(-state[-1]))
        innocent = np.exp(np.log1p(-leak) + segment_sums(-np.logaddexp(0, logit), found.bounds))
        pull = np.where(toxic == 1, -innocent / np.maximum(1 - innocent, 1e-6), 1.0) * share
        by_sentence = pull[text_of_sentence] * each
        gradient = np.concatenate((np.bincount(column, by_sentence[sentence], len(kept)) + SPARSITY,
                                   [by_sentence.sum(), (pull * leak).sum()]))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        state -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        state[:-2] = np.maximum(state[:-2], 0)
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[kept] = state[:-2]
    return Model(weights, float(state[-2]), float(1 / (1 + np.exp(-state[-1]))))


def trained(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit from ``labels`` (``doc_id, toxic``) on a bounded sample of the labelled texts of ``docs``."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = docs.select("doc_id", "text").join(bounded_broadcast(known), "doc_id")
    sample = within_budget(rows, "toxic", SAMPLE_CHARACTERS).select("toxic", "share", "text").toArrow()
    if not sample.num_rows:
        return Model(np.zeros(BUCKETS + 1, np.float32), -20.0, 0.0)
    toxic, emphasis = sample.column("toxic").to_numpy(), 1 / sample.column("share").to_numpy()
    found = gathered(sample.to_batches())
    del sample
    return fitted(toxic, emphasis, found)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``score``, ``worst_sentence`` and ``sentence_score`` of every row of ``docs`` (``doc_id, held_out, text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = text_bytes(batch.column("text"))
            found = sentences(block)
            chances, each = shared.value.chances(found)
            worst: list[str | None] = []
            top: list[float | None] = []
            for i, chance in enumerate(chances):
                a, b = found.bounds[i], found.bounds[i + 1]
                at = a + int(each[a:b].argmax()) if b > a else -1
                top.append(float(each[at]) if b > a else None)
                told = b > a and chance >= THRESHOLD
                worst.append(block.data[slice(*found.spans[at])].tobytes().decode() if told else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(chances), pa.array(top, pa.float64()),
                 pa.array(worst, pa.string())], names=["doc_id", "held_out", "score", "sentence_score", "worst_sentence"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, sentence_score double, worst_sentence string")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and the worst sentence of each document predicted toxic.

    One of four folds by id is held out of training. Null and empty texts have no sentence and
    score the leak; labels that are null or belong to no document don't train; of a document's
    repeated labels the highest holds; without labels every score is 0; repeated documents each
    get their row; an empty table gives no rows; further columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"))
    result = scored(rows, trained(rows.where("NOT held_out"), labels))
    return result.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                         "sentence_score", "worst_sentence")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity_scores(tables.read_table(spark, folder, "documents"), tables.read_table(spark, folder, "labels"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, in all their columns; the text alone decides."""
    model = docs.sparkSession.sparkContext.broadcast(
        trained(docs.where(fold_of(F.col("doc_id"), FOLDS) != HELD_OUT), labels))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            chances, _ = model.value.chances(sentences(text_bytes(batch.column("text"))))
            yield batch.filter(pa.array(chances < THRESHOLD))

    return docs.mapInArrow(clean, docs.schema)
