"""Personal data and secrets in text: fixed patterns, and a classifier trained without labels.

E-mail and IP addresses, payment cards and phone numbers follow from patterns and
checks alone. Credentials and other identity numbers have no such pattern: for
every candidate a regex, a gazetteer and a context labeler vote, expectation-
maximisation over all candidates estimates how far each labeler can be trusted, and
a logistic classifier of the span's shape and surroundings is fitted to the result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm.storage import stored

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "identifier")

MAILBOX_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Everything the three numeric patterns match lies in one such run (and a plus sign before it).
NUMERIC_RUN = re.compile(r"[0-9][0-9 ().+-]*")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Tokens of 12 or more characters with a digit are candidates, as are numbers of 7 or more digits.
TOKEN = re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{12,}={0,2}(?![\w+/=-])")
KEY_SHAPE = re.compile(r"[0-9a-fA-F]{32,}|(?=[^A-Z]*[A-Z])(?=[^a-z]*[a-z])[A-Za-z0-9_+/-]{20,}={0,2}")
IDENTITY_SHAPE = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:[0-9][ -]?){13,19}|\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}")
#: Names that stand before credentials and personal numbers.
PERSONAL_NAMES = frozenset("account apikey api_key auth bearer card credential fax iban key mobile pass passport passwd "
                           "password phone pin pwd secret ssn tax tel token".split())
#: Names that stand before harmless numbers and codes.
HARMLESS_NAMES = frozenset("chapter commit figure isbn issn item license line order page part release section sha table "
                           "version vol volume year".split())
NAME_BEFORE = re.compile(r"([A-Za-z_]+)\W{0,4}$")
ASSIGNED = re.compile(r"[=:]\s?[\"'`]?$")
CONTEXT = 40
VOTES = 3
ROUNDS = 100


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Mailbox and domain around each at sign, the mailbox as long as it can be."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(MAILBOX_CHARACTERS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, rank of kind, end`` of every match of the fixed patterns that passes its check."""
    found = [(a, 0, b) for a, b in email_spans(text)]
    for run in NUMERIC_RUN.finditer(text):
        a, b = run.span()
        a -= a > 0 and text[a - 1] == "+"
        for m in IP.finditer(text, a, b):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text, a, b):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text, a, b):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def described(text: str, start: int, end: int, kind: int) -> int:
    """A candidate's votes and features packed into one small number."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    name = NAME_BEFORE.search(before)
    name_before = name[1].lower() if name else ""
    assigned = bool(ASSIGNED.search(before))
    digits = sum(c.isdigit() for c in span)
    shaped = bool((KEY_SHAPE if kind == 4 else IDENTITY_SHAPE).fullmatch(span))
    by_shape = 2 if shaped else 0 if len(span) < 16 and kind == 4 or digits < 9 and kind == 5 else 1
    by_name = 2 if name_before in PERSONAL_NAMES else 0 if name_before in HARMLESS_NAMES else 1
    by_place = 2 if assigned else 0 if before[-1:].isalnum() or before[-1:] in ("/", ".") else 1
    code = (by_shape * 3 + by_name) * 3 + by_place
    for value, size in ((kind - 4, 2), (min(len(span) // 8, 5), 6), (4 * digits // len(span), 5), (assigned, 2),
                        (name_before in PERSONAL_NAMES, 2), (name_before in HARMLESS_NAMES, 2)):
        code = code * size + int(value)
    return code


def unpacked(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The votes (0 against, 1 none, 2 for) and one-hot features behind packed codes."""
    parts, rest = [], codes.copy()
    for size in (2, 2, 2, 5, 6, 2):
        parts.append(np.eye(size)[rest % size][:, 1:])
        rest = rest // size
    votes = np.stack([rest // 9, rest // 3 % 3, rest % 3], axis=1)
    return votes, np.concatenate([*parts, np.ones((len(codes), 1))], axis=1)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """``start, rank of kind, end, code`` of spans that may be secrets or identity numbers."""
    found: list[tuple[int, int, int]] = []
    for m in TOKEN.finditer(text):
        found.append((m.start(), 4 if any(map(str.isalpha, m[0])) else 5, m.end()))
    for m in CARD.finditer(text):
        if sum(map(str.isdigit, m[0])) >= 7:
            found.append((m.start(), 5, m.end()))
    free, used, out = 0, sorted((a, b) for a, _, b in taken), []
    place = 0
    for a, kind, b in sorted(found, key=lambda s: (s[0], -s[2])):
        while place < len(used) and used[place][1] <= a:
            place += 1
        if a >= free and not (place < len(used) and used[place][0] < b):
            out.append((a, kind, b, described(text, a, b, kind)))
            free = b
    return out


SPAN = "struct<start:long,kind:int,end:long"
FOUND = f"doc_id long, base array<{SPAN}>>, more array<{SPAN},code:int>>"


def found_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fixed-pattern spans and the candidates of each text."""
    base_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    more_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("code", pa.int32())]))
    for batch in batches:
        base, more = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = base_spans(text)
            base.append([dict(zip(("start", "kind", "end"), s)) for s in spans])
            more.append([dict(zip(("start", "kind", "end", "code"), s)) for s in candidates(text, spans)]
                        if NUMERIC_RUN.search(text) else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, base_type), pa.array(more, more_type)],
                                         names=["doc_id", "base", "more"])


class Labelers(NamedTuple):
    """How often each labeler votes against, abstains or votes for, by class, and the share of personal spans."""

    votes: np.ndarray
    share: float

    def personal(self, votes: np.ndarray) -> np.ndarray:
        """Probability that a span with these votes is personal."""
        logs = np.log([[1 - self.share], [self.share]]) + np.log(
            self.votes[:, np.arange(votes.shape[1]), votes]).sum(axis=2)
        return 1 / (1 + np.exp(logs[0] - logs[1]))


def reliabilities(votes: np.ndarray, times: np.ndarray) -> Labelers:
    """Expectation-maximisation over vote patterns and how often each occurs, started from the majority."""
    belief = 1 / (1 + np.exp(-2.0 * (votes - 1).sum(axis=1)))
    for _ in range(ROUNDS):
        table = np.ones((2, votes.shape[1], VOTES))
        for k in range(votes.shape[1]):
            for c, weight in enumerate((1 - belief, belief)):
                table[c, k] += np.bincount(votes[:, k], weight * times, VOTES)
        labelers = Labelers(table / table.sum(axis=2, keepdims=True), float((1 + belief @ times) / (2 + times.sum())))
        belief = labelers.personal(votes)
    return labelers


def accepted_codes(patterns: DataFrame) -> list[int]:
    """Codes whose spans the final classifier calls personal, from ``code, n`` over all candidates.

    A code has fewer than 13,000 values, so the counts are small whatever the corpus.
    """
    rows = patterns.toArrow()
    codes, times = rows.column("code").to_numpy(), rows.column("n").to_numpy().astype(float)
    if not len(codes):
        return []
    votes, features = unpacked(codes)
    target = reliabilities(votes, times).personal(votes)
    weights = np.zeros(features.shape[1])
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ ((chance - target) * times) + 0.1 * weights
        bend = (features * (chance * (1 - chance) * times)[:, None]).T @ features + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 4 / np.abs(step).max()) if np.abs(step).max() else 0
    return codes[(features @ weights > 0) & (votes.sum(axis=1) > VOTES)].tolist()


def code_counts(found: DataFrame) -> DataFrame:
    return found.select(F.explode("more.code").alias("code")).groupBy("code").agg(F.count("*").alias("n"))


def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per kind, the hash of the fixed-pattern spans, and all spans as text."""
    def told(spans: list[dict]) -> str:
        return ",".join(f"{KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in spans)

    for batch in batches:
        base, more = batch.column("base").to_pylist(), batch.column("more").to_pylist()
        counts = [[sum(s["kind"] == k for s in spans) for spans in base] for k in range(len(BASE_KINDS))]
        every = [sorted(a + b, key=lambda s: (s["start"], s["kind"])) for a, b in zip(base, more)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
             pa.array([hashlib.sha256(told(b).encode()).hexdigest() for b in base], pa.string()),
             pa.array(list(map(told, every)), pa.string())],
            names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])


def personal_spans(docs: DataFrame) -> DataFrame:
    """The spans of personal data in every text of ``docs`` (``doc_id``, ``text``).

    Offsets count code points and ends are exclusive. A null text counts as empty and has no
    spans; repeated rows each get their row; an empty table gives no rows; other columns are
    ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(rows.mapInArrow(found_spans, FOUND), "personal-data")
    accepted = F.array(*map(F.lit, accepted_codes(code_counts(found)))).cast("array<int>")
    chosen = found.withColumn("more", F.filter("more", lambda s: F.array_contains(accepted, s["code"])))
    return chosen.mapInArrow(digest, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                     "base_sha256 string, spans string")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span replaced by its kind in square brackets, all columns kept.

    Null texts stay null. Overlapping spans are replaced by the kind that starts first.
    """
    found = docs.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(found_spans, FOUND)
    accepted = frozenset(accepted_codes(code_counts(found)))

    def mask(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts:
            masked = []
            for text in batch.column("text").to_pylist():
                if text:
                    spans = base_spans(text)
                    more = candidates(text, spans) if NUMERIC_RUN.search(text) else []
                    parts, free = [], 0
                    for a, kind, b in sorted(spans + [s[:3] for s in more if s[3] in accepted]):
                        if b > free:
                            parts += [text[free:max(a, free)], f"[{KINDS[kind]}]" if a >= free else ""]
                            free = b
                    text = "".join(parts) + text[free:]
                masked.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(masked, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    return personal_spans(tables.read_table(spark, folder, "documents"))
