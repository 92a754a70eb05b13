"""Source mixes: apportionment against dealing seats one by one, and targets met without breaking limits."""

import random
import re

import pytest

from meterline.llm import source_mix

SCHEMA = "doc_id long, text string, source string, score double"


def dealt(claims, seats):
    quota = {party: 0 for party in claims}
    for _ in range(seats):
        best = max(claims, key=lambda p: (claims[p] / (2 * quota[p] + 1), -p))
        quota[best] += 1
    return quota


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 1234])
def test_quotas_equal_seats_dealt_one_by_one(spark, seats):
    rng = random.Random(seats)
    groups = {g: {p: float(rng.choice([0, 1, 1, 5, 40, 900, 20_000])) for p in range(25)} for g in range(4)}
    groups[0] = {p: 1.0 for p in range(25)}
    rows = [(g, p, c, seats) for g, claims in groups.items() for p, c in claims.items()]
    got = source_mix.apportioned(spark.createDataFrame(rows, "g long, party long, claim_size double, seats long"), ["g"], "claim_size", "seats")
    found = {(r.g, r.party): r.quota for r in got.collect()}
    for g, claims in groups.items():
        assert {p: found[g, p] for p in claims} == dealt(claims, seats)


def filled(sizes, weights, percent, most):
    """Share out by weight, cap, and share the excess again until nothing is above its cap."""
    total, full = percent * sum(sizes) / 100, set()
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        level = (total - sum(most * sizes[i] for i in full)) / max(sum(weights[i % len(weights)] for i in rest), 1)
        above = {i for i in rest if level * weights[i % len(weights)] > most * sizes[i]}
        if not above:
            return [most * s if i in full else level * weights[i % len(weights)] for i, s in enumerate(sizes)]
        full |= above


def test_targets_are_met_and_limits_kept(spark):
    rng = random.Random(8)
    names = ["b", "a", "é", "Z", "", None]
    rows = [(i, "\t".join(["wörd"] * rng.randint(0, 90)), rng.choice(names), 0.1) for i in range(600)]
    rows += [(700, None, "b", None), (701, "", None, None), (702, "one two " * 30_000, "a", None), (703, "x y", "tiny", None), rows[3], rows[3], (None, "no id here", "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = source_mix.mixed(docs, shard_documents=40).collect()
    assert len(got) == len(rows)
    size = {(i, s): len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, s, _ in rows}
    order = sorted({s for _, _, s, _ in rows}, key=lambda s: (s is None, (s or "").encode()))
    sizes = [sum(size[i, s] for i, _, s, _ in rows if s == name) for name in order]
    wanted = filled(sizes, source_mix.WEIGHTS, 150, 2)
    source_of = {r[0]: r[2] for r in rows}
    for name, total, target in zip(order, sizes, wanted):
        mine = [r for r in got if source_of[r.doc_id] == name]
        assert {r.source_size for r in mine} == {total}
        assert all(r.target == pytest.approx(target) for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= 2 * source_mix.BLOCK_WORDS
        assert all(r["size"] == size[r.doc_id, name] and 0 <= r.taken <= 2 * r["size"] for r in mine)
    again = source_mix.mixed(docs.repartition(7), shard_documents=40).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_texts_without_words_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert source_mix.mixed(none).count() == 0
    blank = spark.createDataFrame([(1, " \n", "a", None), (2, None, None, None)], SCHEMA)
    assert [(r.doc_id, r["size"], r.source_size, r.target, r.taken) for r in source_mix.mixed(blank).orderBy("doc_id").collect()] == [
        (1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
