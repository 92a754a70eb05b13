"""Corpus operators against brute force, round trips and held-out answers on small made-up texts."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterline.llm import (
    decontamination,
    interpolation,
    jaccard_join,
    kneser_ney,
    language_id,
    licences,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    toxicity,
)
from meterline.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ban", "der", "fil", "gos", "tum", "wex")]
FILLER = ["the", "of", "and", "to"]


def made_up(rng, n):
    return " ".join(rng.choice(FILLER if rng.random() < 0.4 else WORDS) for _ in range(n))


def documents(count=60):
    """Made-up texts with near copies, exact copies, nulls, an empty text, repeated rows and a long text."""
    rng = random.Random(5)
    texts = [made_up(rng, rng.randint(12, 150)) for _ in range(count)]
    for i in range(0, count, 6):
        changed = texts[i].split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts += [texts[i], " ".join(changed), texts[i].upper()]
    texts += [None, "", "  \n ", "one", "one", "two words", "...", made_up(rng, 20_000)]
    rows = [(i, t, None if i % 11 == 0 else "xx", "s", None, 1.0) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[0], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similarity_classes_equal_brute_force(docs):
    sets = {}
    for doc_id, text, *_ in documents():
        words = word_list(text)
        if doc_id is not None:
            sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    least = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similarity_classes(docs).collect()}
    assert {i: (len(sets[i]), least[i]) for i in sets} == {i: r for i, r in found.items() if i is not None}
    assert found[None][1] == least[0]


def test_search_finds_the_links_of_overlapping_sets():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 60, 300, np.uint64)
    sets = [np.unique(np.append(rng.choice(base, rng.integers(200, 300), False), rng.integers(0, 1 << 60, 5, np.uint64))) for _ in range(80)]
    group = np.arange(80)
    for i in range(80):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                group[group == group[i]] = group[j]
    found = jaccard_join.linked(sets)
    assert len(set(zip(group, found))) == len(set(group)) == len(set(found)) < 80


def test_one_document_of_each_class_stays(docs):
    kept = jaccard_join.one_of_each(docs)
    classes = jaccard_join.similarity_classes(docs.where("doc_id IS NOT NULL"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in classes.select("component_id").distinct().collect())


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(101, 100), (7, 7)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert all(found[i] == 0 for i in range(1, 41)) and found[101] == 100


def test_scores_start_from_smoothed_counts(docs):
    rows = documents()
    counts = collections.Counter()
    for doc_id, text, *_ in rows:
        if zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 != 2:
            counts.update([*word_list(text), None])
    scale = sum(counts.values()) + len(counts) + 1
    expected = sorted((len(word_list(t)) + 1, sum(counts[w] > 0 for w in [*word_list(t), None]),
                       round(sum(math.log10((counts[w] + 1) / scale) for w in [*word_list(t), None]), 4)) for _, t, *_ in rows)
    found = interpolation.text_scores(docs).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert all(r.train_tokens == sum(counts.values()) and r.score < 0 for r in found)


def test_pair_gains_keep_probabilities_summing_to_one():
    rng = np.random.default_rng(1)
    after = rng.integers(0, 9, (513, 513))
    after[7] = 0
    counts, contexts = after.sum(axis=0), after.sum(axis=1)
    weights = rng.random(interpolation.BUCKETS)
    for context, pairs in zip(contexts, after):
        seen = interpolation.estimates(counts, np.full(len(counts), context), pairs, int(counts.sum()) + len(counts))
        assert np.isclose((seen.chance * 10 ** interpolation.gains(seen, weights)).sum(), 1)


def test_rare_words_are_likelier_after_the_words_they_follow(spark):
    # Made-up words: 1,500 pairs in four texts each, and two held-out texts with one of the pairs.
    pairs = [f"left{i} right{i}" for i in range(1500)]
    held_out = [i for i in range(7000, 7100) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    rows = [(i, pairs[i % 1500]) for i in range(6000)] + list(zip(held_out, ["left3 right3", "right3 left3"]))
    found = {r.doc_id: r for r in interpolation.text_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    as_known, reversed_pair = (found[i] for i in held_out)
    assert len(found) == len(rows) and as_known.held_out and np.isclose(as_known.base_score, reversed_pair.base_score)
    assert as_known.score > reversed_pair.score + 2


def fitted(grams: np.ndarray, counts: np.ndarray) -> kneser_ney.Model:
    """The model of counted 4-grams without joins, to compare with."""
    order = np.argsort(grams)
    keys, count = grams[order].astype(np.uint32), counts[order].astype(np.int64)
    observed = [(keys, count)]
    for k in range(kneser_ney.ORDER - 1, 0, -1):
        keys, count = np.unique(keys & ((1 << (kneser_ney.SYMBOL_BITS * k)) - 1), return_counts=True)
        observed.append((keys, count))
    levels: list[kneser_ney.Level] = []
    for k, (keys, count) in enumerate(reversed(observed), start=1):
        off = np.array([0.0, *kneser_ney.discounts(*(int((count == c).sum()) for c in (1, 2, 3, 4)))])[np.minimum(count, 3)]
        contexts, which = np.unique(keys >> kneser_ney.SYMBOL_BITS, return_inverse=True)
        total = np.bincount(which, count, len(contexts))
        weights = np.bincount(which, off, len(contexts)) / np.maximum(total, 1)
        lower = kneser_ney.Model(tuple(levels)).chance(keys & ((1 << (kneser_ney.SYMBOL_BITS * (k - 1))) - 1), k - 1)
        chance = (count - off) / total[which] + weights[which] * lower
        levels.append(kneser_ney.Level(keys, chance, contexts, weights))
    return kneser_ney.Model(tuple(levels))


def test_kneser_ney_probabilities_sum_to_one():
    batch = pa.RecordBatch.from_pydict({"text": ["the cat sat on the mat", "", None, "a cat's hat"]})
    found = pa.Table.from_batches(kneser_ney.count_batches([batch]))
    model = fitted(found["gram"].to_numpy(), found["n"].to_numpy())
    for context in (0, 0x12345, int(found["gram"][3].as_py()) >> kneser_ney.SYMBOL_BITS):
        assert np.isclose(model.chance(np.arange(kneser_ney.SYMBOLS, dtype=np.uint32) + np.uint32(context << kneser_ney.SYMBOL_BITS)).sum(), 1)


def test_joined_counts_give_the_same_model(spark):
    texts = spark.createDataFrame([(t,) for _, t, *_ in documents(12)[:-12]], "text string")
    counts = kneser_ney.gram_counts(texts).persist()
    rows = counts.toArrow()
    keys = rows["gram"].to_numpy().astype(np.uint32)
    expected = fitted(keys, rows["n"].to_numpy())
    probes = np.concatenate((keys, np.arange(0, 1 << 32, 2553109, dtype=np.uint32)))
    model, rare = kneser_ney.interpolated(counts)
    assert rare.isEmpty() and np.allclose(model.chance(probes), expected.chance(probes))


def test_rare_grams_score_as_if_they_were_at_hand(docs):
    counts = kneser_ney.gram_counts(docs.where("doc_id % 2 = 0")).persist()
    whole = quality_model.scored(docs, *kneser_ney.interpolated(counts)).collect()
    model, rare = kneser_ney.interpolated(counts, least_share=1e-3)
    assert 0 < len(model.levels[-1].keys) < counts.count() == len(model.levels[-1].keys) + rare.count()
    parted = quality_model.scored(docs, model, rare).collect()

    def found(rows):
        return sorted((r.doc_id or -1, r.n_symbols, round(r.log10_perplexity, 6)) for r in rows)

    assert found(parted) == found(whole) and len(whole) == docs.count()


def test_letters_of_other_scripts_have_their_own_symbols(spark):
    # Made-up Cyrillic words; the last bytes of their letters differ by 20.
    known, other = "АВБ ", "".join(chr(ord(c) + 20) for c in "АВБ") + " "
    texts = spark.createDataFrame([(1, known * 50, "xx"), (2, other * 50, "xx")], "doc_id long, text string, lang string")
    model = kneser_ney.interpolated(kneser_ney.gram_counts(texts.where("doc_id = 1")))
    found = {r.doc_id: r.log10_perplexity for r in quality_model.scored(texts, *model).collect()}
    assert found[2] > found[1] + 0.5


def test_quality_rules_count_repeats(spark):
    repeated = "a b c d e f a b c d e g\nsame line\nsame line\n \n # * é"
    found = quality_rules.quality_verdicts(spark.createDataFrame([(1, repeated, "xx"), (2, None, None)], "doc_id long, text string, lang string"))
    one, two = sorted(found.collect())
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (19, 31, 2, 1, 10)
    assert one.base_failed and two.base_failed and not two.kept and two.n_words == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        rows.append((i, " ".join("".join(rng.choice(("aeiou", "nrstl", "xyzwk")[j % 2 + i % 2]) for j in range(5)) for _ in range(30)), lang))
    rows += [(900, None, "aa"), (901, "12 34 !?", "bb"), (902, rows[0][1], None)]
    found = language_id.identified(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    answers = {r[0]: r[2] for r in rows}
    held_out = [r for r in found if r.held_out and r.doc_id < 900]
    assert np.mean([r.lang_pred == answers[r.doc_id] for r in held_out]) > 0.95
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id in (900, 901))


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1500):
        parts = [made_up(rng, 8) for _ in range(6)]
        if i % 5 == 0:
            parts[rng.randrange(6)] += " vilewordish"
        rows.append((i, ". ".join(parts)))
        labels.append((i, int(i % 5 == 0)))
    found = toxicity.toxicity_scores(spark.createDataFrame([*rows, (9001, None), (9002, "")], "doc_id long, text string"),
                                     spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")).collect()
    held_out = [r for r in found if r.held_out and r.doc_id < 9000]
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in held_out]) > 0.97
    assert all("vilewordish" in r.worst_sentence for r in held_out if r.predicted and r.doc_id % 5 == 0)


def test_personal_data_patterns_equal_plain_regular_expressions():
    plain = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    rng = random.Random(6)
    # Made-up pieces that join into addresses and numbers belonging to nobody.
    pieces = ["@", ".", "1", "255", "256", "a", "b_", " ", "+", "-", "(", ")", "4111111111111111", "x.y", "@q.r", "+1 (999) 555-0100"]
    for _ in range(5000):
        text, expected = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))), []
        for kind, pattern in enumerate(plain):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                    expected.append((m.start(), kind, m.end()))
        assert personal_data.base_spans(text) == sorted(expected)


def test_personal_data_is_masked(spark):
    # Made-up address and credential.
    rows = [(i, f"é write to made.up{i}@mail.example or use token = \"{'ab12' * 9}{i:04x}\" now", "x") for i in range(30)]
    docs = spark.createDataFrame([*rows, (99, None, "x")], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data.personal_spans(docs).collect()}
    assert found[7].n_email == 1 and found[7].spans.startswith("email:11:32") and "secret:" in found[7].spans and found[99].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert masked[7] == "é write to [email] or use token = \"[secret]\" now" and masked[99] is None


def test_token_ids_equal_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.Encoder(folder)
    rng = random.Random(7)
    pieces = ["the", " ", "\n", "  ", "'s", "don't", "123", "é", ".", "!!", "\t", "　", " 's", "\n\n", "漢字", "́", "½", "\x1c", "<|endoftext|>", "<|endof"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        assert encoder.ids(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packed_sequences_are_full_and_without_gaps(docs):
    rows = packing.packed_documents(docs).collect()
    by_sequence, by_document = collections.defaultdict(list), collections.Counter()
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_document[r.doc_id, r.piece] += 1
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // packing.CAPACITY) + 1
    assert by_document[3, 0] == 3 and len({d for d, _ in by_document}) == len({r[0] for r in documents()})


def test_benchmark_items_are_found(spark):
    rng = random.Random(8)
    items = [(i, made_up(rng, 30 + i)) for i in range(6)] + [(6, "too short"), (7, None), (None, made_up(rng, 20))]
    edited = items[2][1].split(" ")
    edited[0] = "edited"
    docs = [(1, f"{made_up(rng, 50)} {items[1][1].upper()}! {made_up(rng, 9)}", "a"), (2, " ".join(edited), "b"), (2, " ".join(edited), "b"),
            (3, made_up(rng, 300), "c"), (4, None, None), (None, items[5][1], "d"), (5, " ".join(items[3][1].split(" ")[:8]), "e")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    found = [(r[0], r[1], r.start) for r in decontamination.leaked_items(docs.drop("item_id"), items).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 50), (2, 2, 0), (2, 2, 0), (None, 5, 0)], key=str)
    clean = decontamination.without_leaks(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5]


def test_licences_come_from_notices_and_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License.", 1), ("a/COPYING", "x\nLicensed under the Apache License, Version 2.0.", 2),
        ("a/b/c.txt", "plain", 3), ("d/e.txt", None, 4), ("a/f.txt", "Licensed under CC BY-NC 4.0", 5), (None, "plain", 6)],
        "path string, text string, licence int")
    found = {r.path: (r.licence, r.inherited_from) for r in licences.file_licences(files).collect()}
    assert found == {"LICENSE": ("MIT", None), "a/COPYING": ("Apache-2.0", None), "a/b/c.txt": ("Apache-2.0", "a/COPYING"),
                     "d/e.txt": ("MIT", "LICENSE"), "a/f.txt": ("CC-BY-NC-4.0", None), None: (None, None)}


def test_full_licence_texts_and_headers_are_known(spark):
    full = {name: (licences.TEXTS / f"{name}.txt").read_text("utf-8") for name in ("BSD-3-Clause", "MIT", "GPL-2.0", "GPL-3.0")}
    header = "".join(f"# {line}\n" for line in (licences.TEXTS / "Apache-2.0.header.txt").read_text("utf-8").splitlines())
    rows = [(f"{name}/LICENSE", text) for name, text in full.items()]
    rows += [("x/a.py", header + "\nprint(1)\n" * 500), ("BSD-3-Clause/b.py", "print(2)"), ("y/c.txt", "plain words of the day and more")]
    found = {r.path: r.licence for r in licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {**{f"{name}/LICENSE": name for name in full}, "x/a.py": "Apache-2.0", "BSD-3-Clause/b.py": "BSD-3-Clause", "y/c.txt": None}


def test_spdx_lines_are_known(spark):
    names = ["Apache-2.0", "MIT", "GPL-2.0-only", "LGPL-3.0-or-later", "BSD-3-Clause"]
    rows = [(f"{i}/a.c", f"// SPDX-License-Identifier: {name}\n\nint mit = {i};\n") for i, name in enumerate(names)] + [("x/b.c", "mit der Zeit")]
    found = {r.path: r.licence for r in licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"0/a.c": "Apache-2.0", "1/a.c": "MIT", "2/a.c": "GPL-2.0", "3/a.c": "LGPL-3.0", "4/a.c": "BSD-3-Clause", "x/b.c": None}


def test_files_with_the_same_path_keep_their_own_licences(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/LICENSE", "Licensed under the Apache License, Version 2.0.")]
    found = licences.file_licences(spark.createDataFrame(rows, "id long, path string, text string")).collect()
    assert {r.id: r.licence for r in found} == {1: "MIT", 2: "Apache-2.0"}


def test_empty_tables_give_no_rows(spark, none):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (jaccard_join.similarity_classes(none), interpolation.text_scores(none), quality_rules.quality_verdicts(none),
                   quality_model.quality_classes(none, labels), language_id.identified(none), toxicity.toxicity_scores(none, labels),
                   toxicity.without_toxic(none, labels), personal_data.personal_spans(none), personal_data.redacted(none),
                   packing.packed_documents(none), decontamination.leaked_items(none, items)):
        assert result.count() == 0
