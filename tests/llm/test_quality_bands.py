"""Perplexity bands of a language with one much copied page."""

import random

from meterline.llm import quality_rules


def test_copies_do_not_narrow_the_band(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choice("aeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(60)) for _ in range(40)]
    rows = [(i, text, "xx") for i, text in enumerate(texts + texts[:1] * 200)]
    found = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in found)
    assert sum(r.kept for r in found if 0 < r.doc_id < 40) >= 37


def test_a_text_in_rarer_letters_of_a_script_is_less_likely(spark):
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choice("АБВГДЕ") for _ in range(rng.randint(2, 8))) for _ in range(60)) for _ in range(30)]
    twin = "".join(c if c == " " else chr(ord(c) + 20) for c in texts[0])
    rows = [(i, text, "xx") for i, text in enumerate([*texts, twin])]
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found[30].log10_perplexity > found[0].log10_perplexity + 0.01
