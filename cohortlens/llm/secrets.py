"""Secrets in texts, also inside encoded layers.

A text is scanned as it is. Then every stretch that looks encoded (percent signs,
Unicode escapes, base64, compressed data) is unwrapped, the result is scanned, and
what looks encoded in it is unwrapped in turn, until nothing new appears. A secret
found in a layer is reported as the stretch of the text that holds the layer.

Compressed data is unpacked and scanned piece by piece to its end, however much it
holds; only a stretch without white space is held whole.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# A stretch is tried only where it begins, so long unbroken text takes one pass.
PERCENT = re.compile(r"(?<![!-~])[!-~]*%[0-9A-Fa-f]{2}[!-~]*")
ESCAPES = re.compile(r"(?<![!-\[\]-~])(?:\\u[0-9A-Fa-f]{4}|[!-\[\]-~])*\\u[0-9A-Fa-f]{4}(?:\\u[0-9A-Fa-f]{4}|[!-\[\]-~])*")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}+(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++)++={0,2}")
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
PIECE = 1 << 20  # bytes unpacked at a time, so that a small layer cannot fill the memory
VISIBLE = "".join(map(chr, range(33, 127)))

Span = tuple[str, int, int]
SPAN_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string"


def scan(text: str) -> list[Span]:
    """Secrets that are plainly visible: (kind, start, end) in code points."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _unpack(data: bytes) -> Iterator[str]:
    """What compressed data says, in pieces; damaged data, up to the damaged piece."""
    text = codecs.getincrementaldecoder("utf-8")("replace")
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        stream = zlib.decompressobj(wbits=47)
        try:
            while not stream.eof:
                part = stream.decompress(data, PIECE)
                data = stream.unconsumed_tail
                if not part and not data:
                    break
                yield text.decode(part)
        except zlib.error:
            return
        data = stream.unused_data


def _whole_matches(parts: Iterable[str]) -> Iterator[str]:
    """``parts`` dealt anew so that each match in all of them together is whole in one.

    The last stretch without white space waits for its end. The two before it are
    given again with it, as a name, its sign and its value can be apart.
    """
    held: list[str] = []
    for part in parts:
        held.append(part)
        if not part.rstrip(VISIBLE):
            continue
        text = "".join(held)
        end = back = len(text.rstrip(VISIBLE))
        for _ in range(2):
            back = len(text[:back].rstrip(" ").rstrip(VISIBLE))
        yield text[:end]
        held = [text[back:]]
    yield "".join(held)


def _from_base64(data: str) -> Iterator[str]:
    """What a stretch says as base64, line breaks left out.

    Right before it may stand a path or name in the same letters. The stretch is
    therefore read from each of its first four letters, one of which is in step with
    it, and compressed data is looked for anywhere in the result.
    """
    letters = "".join(data.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    for skip in range(4):
        own = letters[skip : len(letters) - ((len(letters) - skip) % 4 == 1)]
        raw = base64.b64decode(own + "=" * (-len(own) % 4))
        yield raw.decode(errors="replace")
        for at in sorted({0, *(m.start() for m in COMPRESSED.finditer(raw))}):
            yield from _whole_matches(_unpack(raw[at:]))


def _unescape(data: str) -> str:
    return re.sub(r"\\u([0-9A-Fa-f]{4})", lambda m: chr(int(m[1], 16)), data)


def layers(text: str) -> Iterator[tuple[int, int, str]]:
    """Encoded stretches of a text: start, end and what they say."""
    if "%" in text:
        yield from ((*m.span(), unquote(m[0])) for m in PERCENT.finditer(text))
    if "\\u" in text:
        yield from ((*m.span(), _unescape(m[0])) for m in ESCAPES.finditer(text))
    for pattern in (BASE64, WRAPPED):
        for m in pattern.finditer(text):
            yield from ((*m.span(), inner) for inner in _from_base64(m[0]))


def find(text: str) -> tuple[list[Span], list[Span]]:
    """Plainly visible secrets, and those in encoded layers as spans of ``text``.

    A layer that was seen at the same place is not unwrapped again, so texts that
    decode to themselves end the search.
    """
    base, inner, seen = scan(text), set(), set()
    work = [(None, layers(text))]
    while work:
        outer, rest = work[-1]
        if (found := next(rest, None)) is None:
            work.pop()
            continue
        start, end = outer or found[:2]
        layer = found[2]
        key = start, hashlib.blake2b(layer.encode(errors="surrogatepass"), digest_size=16).digest()
        if key not in seen:
            seen.add(key)
            inner.update((kind, start, end) for kind, _, _ in scan(layer))
            work.append(((start, end), layers(layer)))
    return base, sorted(inner - set(base))


def spell(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts of visible secrets by kind, their spans
    (``base``) and all spans, those in encoded layers included.

    Null and empty texts have none; repeated rows are reported alike.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                base, inner = find(value.as_py() or "")
                rows.append((*(sum(kind == x for x, _, _ in base) for kind in KINDS), spell(base), spell(base + inner)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.record_batch(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, types))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"],
            )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(search, SPAN_SCHEMA)


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every row of the ``documents`` table."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans"
    )
