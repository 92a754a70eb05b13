"""Importance resampling against a plain computation over small made-up texts."""

import collections
import hashlib
import math
import random
import re
import zlib

from meterline.llm import resampling

SCHEMA = "doc_id long, text string, source string, score double"
LETTERS = ["alpha", "Beta", "gamma", "delta", "épée", "слово", "x" * 40, "42"]


def texts(count, seed):
    rng = random.Random(seed)
    return [rng.choice([" ", ", ", "-"]).join(rng.choice(LETTERS) for _ in range(rng.randint(0, 60))) for _ in range(count)]


def runs(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least, longest, buckets, seed):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s = collections.Counter(bucket(f) for _, t in docs for f in runs(t, longest)[1])
    t = collections.Counter(bucket(f) for x in target for f in runs(x, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, features = runs(text, longest)
        weight = sum(gain[bucket(f)] for f in features)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = place
    return ordered(r[:5] for r in rows)


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_draw_equals_a_plain_sort(spark, monkeypatch):
    docs = list(enumerate(texts(300, 1))) + [(900, None), (901, ""), (None, "alpha " * 30), (5, "beta " * 25), (5, "beta " * 25)]
    target = ["gamma delta gamma", None, "42 épée"]
    rows = spark.createDataFrame([(i, t, None, 0.5) for i, t in docs], SCHEMA).repartition(5)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    monkeypatch.setattr(resampling, "GROUP", 7)
    for percent, least, longest in ((10, 20, 1), (55, 0, 3), (100, 1, 2)):
        got = resampling.resampled(rows, aim, percent, least, longest, buckets=50, seed=7)
        assert ordered(got.collect()) == expected(docs, target, percent, least, longest, 50, 7)


def test_ties_go_to_smaller_ids_and_repeated_rows_are_drawn_one_by_one(spark):
    keys = spark.createDataFrame([(5, i // 2, i) for i in range(40)], "score long, id long, row long").repartition(3)
    assert resampling.last_drawn(keys, 7) == (5, 3, 6)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, "alpha " * 30, None, None)], SCHEMA)
    assert resampling.resampled(none, one).count() == 0
    assert resampling.resampled(one, none, percent=100).first()["rank"] == 1


def test_long_texts_and_words_are_hashed_whole(spark):
    text = "ab1" * 50_000 + " " + "word " * 100_000
    rows = spark.createDataFrame([(1, text, None, None), (2, text[:-2], None, None)], SCHEMA)
    got = ordered(resampling.resampled(rows, rows, 100, 20, 1, 997, 3).collect())
    assert got == expected([(1, text), (2, text[:-2])], [text, text[:-2]], 100, 20, 1, 997, 3)
