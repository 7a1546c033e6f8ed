"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Patterns find the clear cases. A skip-chain conditional random field then labels
the other strings that look like contact data. Neighbouring strings share a
potential, and so do strings with the same digits anywhere in a document; loopy
message passing carries a clear case's label to its less clear repeats.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import add_columns

KINDS = ("email", "ip", "card", "phone")
# Documents whose strings the random field is fitted on at most.
TRAINING_DOCUMENTS = 20_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DATE = re.compile(r"\(?(?:(?:19|20)[0-9]{2}([-./ ])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./ ])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])")
_LOOSE = re.compile(r"(?<![\w+.@-])\(?[0-9](?:[ ().-]{0,3}[0-9]){6,18}(?![\w@])")

Span = tuple[int, int, int]


def _emails(text: str) -> list[Span]:
    """Leftmost addresses; each at sign is looked at once, however long the text."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = at + 1
        if domain:
            out.append((start, domain.end(), 0))
            done = domain.end()
        at = text.find("@", done)
    return out


def _addresses(text: str) -> list[Span]:
    """Four dotted numbers up to 255 each, in runs taken four numbers at a time."""
    out = []
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        start = run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                out.append((start, end, 1))
            start = end + 1
    return out


def passes_luhn(digits: str) -> bool:
    """Check digit test of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def clear_cases(text: str) -> list[Span]:
    """Spans that the patterns find, as (start, end, kind), in order."""
    out = _emails(text) if "@" in text else []
    out += _addresses(text)
    for found in _CARD.finditer(text):
        if 12 <= len(digits := _digits(found[0])) <= 19 and passes_luhn(digits):
            out.append((found.start(), found.end(), 2))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= len(_digits(found[0])) <= 15:
                out.append((found.start(), found.end(), 3))
    return sorted(out, key=lambda s: (s[0], s[2]))


FEATURES = 14
# Shapes that are no sign of a phone number: too few or too many digits, digits
# without a gap, or a date.
_NO_PHONE = [5, 8, 9, 10, 13]
# Score that a repeat adds to equal labels, before any example of it.
SAME_LABEL = 10.0


def _shape(text: str) -> np.ndarray:
    """What a string looks like, and whether it fails the check of what it looks like."""
    digits = _digits(text)
    out = np.zeros(FEATURES, np.float32)
    out[0] = 1
    out[1] = "@" in text
    out[2] = text.count(".") == 3 and not set(text) - set("0123456789.")
    out[3] = "(" in text
    out[4] = " " in text or "-" in text
    out[5] = len(digits) < 9
    out[6] = 9 <= len(digits) < 12
    out[7] = 12 <= len(digits) < 16
    out[8] = len(digits) == 16
    out[9] = len(digits) > 16
    out[10] = text.isdigit()
    out[11] = text.count(".") in (1, 2)
    out[12] = 12 <= len(digits) <= 19 and not passes_luhn(digits) or bool(out[2]) and not _addresses(text)
    out[13] = _DATE.match(text) is not None
    return out


@dataclass
class Strings:
    """Contact-like strings of a text: spans, known labels (-1: open), shapes and repeats."""

    spans: list[Span]
    known: np.ndarray
    shapes: np.ndarray
    earlier: np.ndarray


def contact_strings(text: str, found: list[Span]) -> Strings:
    """The clear cases and the loose digit strings between them, in text order.

    ``earlier`` is the index of the last string with the same digits (or the same
    address), else -1. So a string repeated n times has n - 1 links.
    """
    taken, spans = found, []
    starts = [s for s, _, _ in taken]
    for loose in _LOOSE.finditer(text):
        k = int(np.searchsorted(starts, loose.end(), "left"))
        if not any(end > loose.start() for _, end, _ in taken[max(0, k - 4) : k]):
            spans.append((loose.start(), loose.end(), -1))
    spans = sorted([*taken, *spans])
    last: dict[str, int] = {}
    earlier = np.full(len(spans), -1)
    for k, (start, end, _) in enumerate(spans):
        piece = text[start:end]
        # Country codes come and go, so numbers are compared by their last nine digits.
        name = piece.lower() if "@" in piece else _digits(piece)[-9:]
        earlier[k] = last.get(name, -1)
        last[name] = k
    shapes = np.array([_shape(text[a:b]) for a, b, _ in spans], np.float32).reshape(-1, FEATURES)
    return Strings(spans, np.array([kind for _, _, kind in spans]), shapes, earlier)


@dataclass
class ContactModel:
    """Scores of labels by shape, for neighbours, and for strings that repeat.

    Label 0 is none, label k + 1 is ``KINDS[k]``.
    """

    shape: np.ndarray
    chain: np.ndarray
    repeat: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_contact_model(strings: list[Strings], rounds: int = 300, decay: float = 1e-2) -> ContactModel:
    """Fit by pseudo-likelihood: each string's label given its shape, neighbours and repeats.

    Open strings that may be phone numbers without their plus sign are unobserved:
    neither they nor their links count. So are repeats of clear cases. The other open
    strings are examples of none.
    """
    labels = len(KINDS) + 1
    same = SAME_LABEL * np.eye(labels)
    model = ContactModel(np.zeros((FEATURES, labels)), np.zeros((labels, labels)), same.copy())
    strings = [s for s in strings if len(s.spans)]
    if not strings:
        model.shape[0, 0] = 1
        return model
    first = np.concatenate([[0], np.cumsum([len(s.spans) for s in strings])])
    shapes = np.concatenate([s.shapes for s in strings]).astype(float)
    truth = np.concatenate([s.known for s in strings]) + 1
    repeats = np.concatenate([np.where(s.earlier >= 0, s.earlier + f, -1) for s, f in zip(strings, first)])
    later = np.flatnonzero(repeats >= 0)
    inner = np.setdiff1d(np.arange(len(truth)), first[:-1])
    group = np.arange(len(truth))
    for k in later:
        group[k] = group[repeats[k]]
    repeated = np.bincount(group, truth > 0)[group] > 0
    seen = (truth > 0) | shapes[:, _NO_PHONE].any(axis=1) & ~repeated
    if not seen.any():
        model.shape[0, 0] = 1
        return model
    links = [(inner - 1, inner, "chain"), (repeats[later], later, "repeat")]
    links = [(a[both], b[both], name) for a, b, name in links for both in [seen[a] & seen[b]]]
    one = np.eye(labels)[truth]
    for _ in range(rounds):
        scores = shapes @ model.shape
        for a, b, name in links:
            table = getattr(model, name)
            np.add.at(scores, a, table[truth[b]])
            np.add.at(scores, b, table[truth[a]])
        miss = (one - _softmax(scores)) * seen[:, None]
        model.shape += 0.5 * (shapes.T @ miss / seen.sum() - decay * model.shape / 10)
        for a, b, name in links:
            table = getattr(model, name)
            slope = one[b].T @ miss[a] + one[a].T @ miss[b]
            usual = same if name == "repeat" else 0
            table += 0.5 * ((slope + slope.T) / 2 / seen.sum() - decay * (table - usual) / 10)
    return model


def label_strings(strings: Strings, model: ContactModel, rounds: int = 10) -> np.ndarray:
    """Most probable label of each string, by loopy belief propagation."""
    n, labels = len(strings.spans), len(KINDS) + 1
    scores = strings.shapes @ model.shape
    known = strings.known >= 0
    scores[known] = -50
    scores[known, strings.known[known] + 1] = 50
    later = np.flatnonzero(strings.earlier >= 0)
    a = np.concatenate([np.arange(n - 1), strings.earlier[later]])
    b = np.concatenate([np.arange(1, n), later])
    tables = np.concatenate([np.repeat(model.chain[None], n - 1, 0), np.repeat(model.repeat[None], len(later), 0)])
    # Messages go both ways; entry k and entry k + len(a) are each other's reverse.
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    tables = np.concatenate([tables, tables])
    messages = np.zeros((len(source), labels))
    back = np.roll(np.arange(len(source)), len(a))
    for _ in range(rounds):
        belief = scores.copy()
        np.add.at(belief, target, messages)
        sent = (belief[source] - messages[back])[:, :, None] + tables
        top = sent.max(axis=1)
        sent = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
    belief = scores.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def all_spans(text: str, model: ContactModel) -> list[tuple[int, int, int, bool]]:
    """Clear cases and the strings that the model adds: start, end, kind, clear."""
    found = clear_cases(text)
    strings = contact_strings(text, found)
    out = [(*span, True) for span in found]
    if len(strings.spans) > len(found):
        labels = label_strings(strings, model)
        out += [(a, b, int(k) - 1, False) for (a, b, kind), k in zip(strings.spans, labels) if kind < 0 and k > 0]
    return sorted(out, key=lambda s: (s[0], s[2]))


def _suspects(texts: pa.Array) -> tuple[list[int], list[str]]:
    """Rows that hold a digit or an at sign, without which there is nothing to find."""
    rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False))
    return rows.tolist(), texts.take(pa.array(rows)).to_pylist()


def train_contact_model(docs: DataFrame, text: str = "text", key: str = "doc_id", documents: int = TRAINING_DOCUMENTS) -> ContactModel:
    """Fit the random field on the clear cases of at most ``documents`` documents."""
    ids = docs.select(F.col(key).alias("key")).where("key is not null").distinct()
    ids = ids.orderBy(F.xxhash64(F.col("key").cast("string")), "key").limit(documents)
    # At most `documents` ids are sent to the executors.
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(ids), "key")

    def strings(texts: pa.Array):
        out = [None] * len(texts)
        for row, value in zip(*_suspects(texts)):
            s = contact_strings(value, clear_cases(value))
            if s.spans:
                out[row] = np.column_stack([s.known, s.earlier, s.shapes]).astype(np.float32).tobytes()
        return (pa.array(out, pa.binary()),)

    rows = add_columns(sample, "text", strings, "strings binary", ["key"]).where("strings is not null").toPandas()
    rows = rows.sort_values(["key", "strings"], kind="stable").head(documents)
    tables = [np.frombuffer(x, np.float32).reshape(-1, FEATURES + 2) for x in rows["strings"]]
    return fit_contact_model([Strings([(0, 0, 0)] * len(t), t[:, 0].astype(int), t[:, 2:], t[:, 1].astype(int)) for t in tables])


def find_personal_data(docs: DataFrame, model: ContactModel, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``spans``: start, end (exclusive, in code points), kind, and whether a pattern found it.

    NULL and empty texts have none.
    """

    def find(texts: pa.Array):
        out = [[] for _ in range(len(texts))]
        for row, value in zip(*_suspects(texts)):
            out[row] = [{"start": a, "end": b, "kind": KINDS[k], "clear": c} for a, b, k, c in all_spans(value, model)]
        kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("clear", pa.bool_())])
        return (pa.array(out, pa.list_(kind)),)

    return add_columns(docs, text, find, "spans array<struct<start:bigint,end:bigint,kind:string,clear:boolean>>", keep)


def mask_personal_data(docs: DataFrame, model: ContactModel, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as ``[EMAIL]``."""

    def mask(texts: pa.Array):
        out = texts.to_pylist()
        for row, value in zip(*_suspects(texts)):
            pieces, at = [], 0
            for start, end, kind, _ in all_spans(value, model):
                if start >= at:
                    pieces += [value[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            out[row] = "".join([*pieces, value[at:]])
        return (pa.array(out, pa.string()),)

    order = docs.columns
    return add_columns(docs, text, mask, f"`{text}` string").select(*[f"`{c}`" for c in order])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train_contact_model(docs), keep=["doc_id"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    clear = F.filter("spans", lambda s: s["clear"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["clear"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS], F.sha2(joined(clear), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
