"""Personal data in texts: patterns, and a skip-chain conditional random field.

Patterns find well-formed addresses and numbers. What they miss, such as a number
repeated without its prefix, looks like nothing on its own but like data found
elsewhere in the text. The field labels tokens as private or not. Neighbouring tokens
share a potential, and so do distant tokens that are the same or end with the same
digits, as a phone number does with and without its area code; loopy message passing then brings the labels of a document in line.

Weights are learned from the patterns' own findings in a bounded number of texts:
token features by logistic regression, potentials from how often such pairs agree.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
LOCAL_DIGITS = 7  # what a number keeps when it is written without its country and area codes
EDGE = "()[]{}<>\"'.,;:!?*#$%&|"

Span = tuple[str, int, int]
SPAN_SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string"


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def match_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, sought from their at signs so that long unbroken text takes one pass."""
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        mailbox = len(before) - len(before.rstrip(MAILBOX))
        host = HOST.match(text, at) if mailbox else None
        if host:
            yield at - mailbox, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def match_patterns(text: str) -> list[Span]:
    """Well-formed personal data: (kind, start, end) in code points, in order."""
    found: list[Span] = [("email", *span) for span in match_emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


@dataclass(frozen=True)
class Tokens:
    """Tokens of a text with a digit or an at sign, which alone can be private."""

    spans: list[tuple[int, int]]
    words: list[str]
    chain: list[tuple[int, int]]  # neighbours in the text
    skip: list[tuple[int, int]]  # each token and the next one like it


def read_tokens(text: str) -> Tokens:
    spans, words, chain = [], [], []
    for m in TOKEN.finditer(text):
        word = m[0].strip(EDGE)
        if not word:
            continue
        start = m.start() + m[0].index(word)
        if spans and not text[spans[-1][1] : start].strip(EDGE + " "):
            chain.append((len(spans) - 1, len(spans)))
        spans.append((start, start + len(word)))
        words.append(word)
    last: dict[str, int] = {}
    skip = []
    for i, word in enumerate(words):
        digits = re.sub("[^0-9]", "", word)
        for key in {word.lower(), digits[-LOCAL_DIGITS:] if len(digits) >= 6 else word.lower()}:
            if key in last:
                skip.append((last[key], i))
            last[key] = i
    return Tokens(spans, words, chain, sorted(set(skip)))


def features(word: str) -> list[str]:
    """What a token looks like: its shape, digits and signs."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: f"{min(len(m[0]), 9)}", word))
    digits = sum(c.isdigit() for c in word)
    return [f"shape {shape[:20]}", f"digits {min(digits, 20)}", f"letters {digits < sum(map(str.isalpha, word))}",
            *(f"has {sign}" for sign in "@+-.=:" if sign in word)]


@dataclass
class Field:
    """Log-odds of being private by feature, and what a pair gains if its labels agree."""

    bias: float = -4.0
    weights: dict[str, float] = field(default_factory=dict)
    chain: float = 0.0
    skip: float = 0.0

    def private(self, tokens: Tokens, known: list[bool], rounds: int = 10) -> np.ndarray:
        """Chance that each token is private, given those ``known`` to be."""
        alone = np.array([
            8.0 if sure else self.bias + sum(self.weights.get(name, 0.0) for name in features(word))
            for word, sure in zip(tokens.words, known)
        ])
        pairs = tokens.chain + tokens.skip
        if not pairs:
            return 1 / (1 + np.exp(-alone))
        a, b = np.array(pairs).T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        bond = np.tanh(np.tile([self.chain] * len(tokens.chain) + [self.skip] * len(tokens.skip), 2) / 2)
        sent = np.zeros(len(source))
        for _ in range(rounds):
            belief = alone + np.bincount(target, sent, len(alone))
            new = 2 * np.arctanh(bond * np.tanh((belief[source] - sent[back]) / 2) * (1 - 1e-9))
            sent = (sent + new) / 2
        return 1 / (1 + np.exp(-np.clip(alone + np.bincount(target, sent, len(alone)), -50, 50)))


def _found_kinds(tokens: Tokens, base: list[Span]) -> list[str | None]:
    """For each token, the kind of the found data that it overlaps, if any. Both are in order."""
    kinds: list[str | None] = []
    spans, kind, reach = iter([*base, ("", math.inf, math.inf)]), None, 0
    following = next(spans)
    for start, end in tokens.spans:
        while following[1] < end:
            if following[2] > reach:
                kind, _, reach = following
            following = next(spans)
        kinds.append(kind if reach > start else None)
    return kinds


def learn(texts: list[str], rounds: int = 200) -> Field:
    """Fit a field to the patterns' findings in ``texts``; without any, it finds nothing."""
    names: dict[str, int] = {}
    rows, labels = [], []
    agree = {"chain": np.ones(2), "skip": np.ones(2)}
    for text in texts:
        tokens = read_tokens(text)
        known = [kind is not None for kind in _found_kinds(tokens, match_patterns(text))]
        rows += [[names.setdefault(name, len(names)) for name in features(word)] for word in tokens.words]
        labels += known
        for kind in agree:
            for a, b in getattr(tokens, kind):
                if known[a] or known[b]:
                    agree[kind][int(known[a] and known[b])] += 1
    if not any(labels):
        return Field()
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    column, truth = np.concatenate(rows).astype(int), np.array(labels, float)
    weights, bias = np.zeros(len(names)), -1.0
    often = np.bincount(column, minlength=len(names)) + 10.0
    for _ in range(rounds):
        error = truth - 1 / (1 + np.exp(-(bias + np.bincount(row, weights[column], len(rows)))))
        weights += 2 * np.bincount(column, error[row], len(names)) / often - 0.002 * weights
        bias += error.mean()
    bonds = {kind: max(0.0, float(np.log(counts[1] / counts[0]))) for kind, counts in agree.items()}
    return Field(bias, dict(zip(names, weights.tolist())), **bonds)


def find(text: str, model: Field) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those that the field adds.

    An added span takes the kind of the found data that it is tied to; a token that
    nothing found is tied to adds none.
    """
    base = match_patterns(text)
    if not base:
        return base, []
    tokens = read_tokens(text)
    kinds = {i: kind for i, kind in enumerate(_found_kinds(tokens, base)) if kind}
    known = [i in kinds for i in range(len(tokens.spans))]
    if all(known) or not tokens.skip:
        return base, []
    ties = defaultdict(list)
    for a, b in tokens.skip:
        ties[a].append(b)
        ties[b].append(a)
    work = list(kinds)
    while work:
        i = work.pop()
        for j in ties[i]:
            if j not in kinds:
                kinds[j] = kinds[i]
                work.append(j)
    chance = model.private(tokens, known)
    return base, [(kinds[i], *tokens.spans[i]) for i in sorted(kinds) if not known[i] and chance[i] > 0.5]


def spell(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or overlapping spans together, replaced by its kind."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def learn_from(docs: DataFrame, doc_id: str, text: str, sample_docs: int = 2000, sample_chars: int = 20_000) -> Field:
    """Learn from up to ``sample_docs`` texts with digits or at signs: half of them hold
    what the patterns find, wherever in the table they are, and half do not.

    The smallest hashes are drawn, so the order of rows does not matter. Texts are first
    counted by the length of their hash, so that only about as many as are wanted leave
    the tasks. Of a long text, ``sample_chars`` characters around its first finding count.
    """
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, text), 1)
    some = docs.where(F.col(text).rlike("[0-9@]")).select(F.length(F.bin(draw)).alias("bits"), draw.alias("draw"), F.col(text).alias("text"))

    def search(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for value in batch.column(2):
                value = value.as_py()
                base = match_patterns(value)
                start = max(0, min(base[0][1] - chars // 2, len(value) - chars)) if base else 0
                found.append(bool(base))
                texts.append(value[start : start + chars])
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(found, pa.bool_())]
            yield pa.record_batch(columns, names=["bits", "draw", "text", "found"])

    def searched(rows: DataFrame, chars: int) -> DataFrame:
        return rows.mapInArrow(lambda batches: search(batches, chars), "bits int, draw long, text string, found boolean")

    counts = searched(some, 0).groupBy("found", "bits").count().orderBy("bits").collect()
    half, total, reach = sample_docs // 2, {True: 0, False: 0}, {True: 0, False: 0}
    for row in counts:
        if total[row.found] < half:
            total[row.found] += row["count"]
            reach[row.found] = row.bits
    wanted = F.col("bits") <= F.when(F.col("found"), reach[True]).otherwise(reach[False])
    rows = searched(some.where(F.col("bits") <= max(reach.values())), sample_chars).where(wanted)
    drawn = sorted(rows.select("draw", "text", "found").distinct().collect())
    found, others = ([row.text for row in drawn if row.found == kind][:half] for kind in (True, False))
    return learn(found + others)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts of patterns by kind, their spans (``base``)
    and all spans, the field's included. Null and empty texts have none."""
    model = learn_from(docs, doc_id, text)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                base, more = find(value.as_py() or "", model)
                rows.append((*(sum(kind == x for x, _, _ in base) for kind in KINDS), spell(base), spell(base + more)))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.record_batch(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, types))],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base", "spans"],
            )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(search, SPAN_SCHEMA)


def redact_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind; all rows and
    other columns stay, and null texts stay null."""
    model, at = learn_from(docs, doc_id, text), docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if value is None else redact(value, sum(find(value, model), []))
                for value in (x.as_py() for x in batch.column(at))
            ]
            columns = batch.columns
            columns[at] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names=batch.schema.names)

    return docs.mapInArrow(clean, docs.schema)


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every row of the ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans"
    )
