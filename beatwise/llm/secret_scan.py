"""Secrets in texts, also inside encoded layers.

Three kinds are searched: assignments of a password, token or key, access key
ids, and long hexadecimal keys. A text is then unwrapped: stretches with percent
or Unicode escapes, base64 and compressed data become texts of their own on a
worklist, which are searched and unwrapped in turn until nothing new comes up.
Every character of a layer remembers the stretch of the original text it came
from, and findings are reported in those terms. A layer is entered once for each
place it stands at, so repeated secrets are all found and layers that contain
themselves end.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import gzip
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# Escapes are decoded together over whole stretches of characters that a secret or an encoded layer can hold.
STRETCH = re.compile(r"""[A-Za-z0-9+/_.=:"'%\\\s-]+""", re.A)
ESCAPE = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})")

# What a text must hold to contain a secret or an encoded layer, for a first pass over whole batches.
SUSPICIOUS = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
              r"""|%[0-9A-Fa-f]{2}|\\[ux][0-9A-Fa-f]{2}|[A-Za-z0-9+/_-]{16}""")


class Span(NamedTuple):
    """A finding ``text[start:end]`` in code points, of the kind ``KINDS[kind]``."""

    start: int
    kind: int
    end: int


class Layer(NamedTuple):
    """A text with the original start and end of each of its characters (None: the original itself)."""

    text: str
    starts: list[int] | None
    ends: list[int] | None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return min(self.starts[start:end]), max(self.ends[start:end])


def find_plain(text: str) -> list[Span]:
    """Secrets written openly, per kind the leftmost ones that do not overlap."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _opened(data: bytes) -> bytes | None:
    """Compressed data without its compression; None if it is none or damaged."""
    for magic, opener in ((b"\x1f\x8b", gzip.decompress), (b"BZh", bz2.decompress), (b"\xfd7zXZ", lzma.decompress),
                          (b"x", zlib.decompress)):
        if data.startswith(magic):
            try:
                return opener(data)
            except (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError):
                return None
    return None


def _decompressed(data: bytes) -> bytes:
    """``data`` after all its compressions are undone; data that contains itself is opened once."""
    seen = set()
    while data not in seen and (opened := _opened(data)) is not None:
        seen.add(data)
        data = opened
    return data


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text and all(c.isprintable() or c in "\t\r\n" for c in text) else None


def _unescaped(layer: Layer, match: re.Match) -> Layer:
    """The matched stretch with its escapes decoded, the rest as it is."""
    text, starts, ends, at = [], [], [], match.start()

    def add(decoded: str, start: int, width: int, step: int) -> None:
        text.append(decoded)
        for i in range(len(decoded)):
            low, high = layer.origin(start + step * i, start + step * i + width)
            starts.append(low)
            ends.append(high)

    for piece in ESCAPE.finditer(layer.text, match.start(), match.end()):
        add(layer.text[at:piece.start()], at, 1, 1)
        at, size = piece.end(), len(piece[0])
        if piece[1]:
            decoded = unquote_to_bytes(piece[1]).decode(errors="replace")
            single = len(decoded) * 3 == size  # one escape per character, or the whole run for each
            add(decoded, piece.start(), 3 if single else size, 3 if single else 0)
        else:
            add(chr(int(piece[2] or piece[3], 16)), piece.start(), size, 0)
    add(layer.text[at:match.end()], at, 1, 1)
    return Layer("".join(text), starts, ends)


def _blocks(text: str) -> Iterator[list[tuple[int, int]]]:
    """Where base64 data can stand: single lines, and lines of one width with or without a last one that may be shorter."""
    until = 0
    for match in BASE64.finditer(text):
        yield [match.span()]
        width = match.end() - match.start()
        if match.start() < until or width % 4:
            continue
        lines, full = [match.span()], True
        while full and (line := NEXT_LINE.match(text, lines[-1][1])) and len(line[1]) <= width:
            lines.append(line.span(1))
            full = len(line[1]) == width and not line[1].endswith("=")
        if len(lines) > 1:
            until = lines[-1][1]
            yield lines
            if len(lines) > 2:
                yield lines[:-1]


def _decoded(layer: Layer, lines: list[tuple[int, int]]) -> Layer | None:
    """The text that base64 digits on these lines stand for, if it is readable."""
    digits = "".join(layer.text[start:end] for start, end in lines)
    known = digits.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(known + "=" * (-len(known) % 4))
    except binascii.Error:
        return None
    opened = _decompressed(data)
    text = _readable(opened)
    if text is None:
        return None
    if opened is not data or not text.isascii():
        low, high = layer.origin(lines[0][0], lines[-1][1])
        return Layer(text, [low] * len(text), [high] * len(text))
    places = [i for start, end in lines for i in range(start, end)]  # three characters from every four digits
    groups = [layer.origin(places[i], places[min(i + 4, len(places)) - 1] + 1) for i in range(0, len(places), 4)]
    return Layer(text, [groups[i // 3][0] for i in range(len(text))], [groups[i // 3][1] for i in range(len(text))])


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The texts encoded in a layer, one level deep."""
    if "%" in layer.text or "\\" in layer.text:
        for match in STRETCH.finditer(layer.text):
            if ESCAPE.search(layer.text, match.start(), match.end()):
                yield _unescaped(layer, match)
    for lines in _blocks(layer.text):
        if (decoded := _decoded(layer, lines)) is not None:
            yield decoded


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """``(openly written secrets, all secrets)``, each ordered by start and kind."""
    plain = find_plain(text)
    found, seen, work = set(plain), set(), [Layer(text, None, None)]
    while work:
        for layer in unwrap(work.pop()):
            place = (*layer.origin(0, len(layer.text)), layer.text)
            if place not in seen:
                seen.add(place)
                work.append(layer)
                for span in find_plain(layer.text):
                    start, end = layer.origin(span.start, span.end)
                    found.add(Span(start, span.kind, end))
    return plain, sorted(found)


def _suspicious(texts: pa.Array) -> list[int]:
    """Positions of the texts that can hold a secret or an encoded layer."""
    return pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, SUSPICIOUS), False)).to_pylist()


SPANS = ArrayType(StructType([StructField(name, IntegerType()) for name in Span._fields]))


def scan(documents: DataFrame) -> DataFrame:
    """``documents`` with the columns ``plain_secrets`` and ``secrets`` (arrays of start, kind, end).

    Whole texts are searched; null and empty texts have no secrets.
    """
    kept = documents.drop("plain_secrets", "secrets")
    schema = StructType([*kept.schema, StructField("plain_secrets", SPANS), StructField("secrets", SPANS)])
    position = kept.columns.index("text")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(position)
            found = [([], [])] * batch.num_rows
            for i in _suspicious(texts):
                found[i] = find_secrets(texts[i].as_py())
            columns = [pa.array([[span._asdict() for span in pair[k]] for pair in found], spans) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "plain_secrets", "secrets"])

    return kept.mapInArrow(run, schema)


def masked(text: str, mask: str) -> str:
    """``text`` with its secrets replaced; secrets that overlap become one mask."""
    parts, at = [], 0
    for start, _, end in find_secrets(text)[1]:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; other texts, null ones too, stay as they are.

    A column ``n_chars`` follows the length of a changed text.
    """
    position = documents.columns.index("text")
    lengths = documents.columns.index("n_chars") if "n_chars" in documents.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns]
            texts = columns[position]
            changed = {}
            for i in _suspicious(texts):
                text = texts[i].as_py()
                if (clean := masked(text, mask)) != text:
                    changed[i] = clean
            if changed:
                columns[position] = pa.array([changed.get(i, text) for i, text in enumerate(texts.to_pylist())], texts.type)
                if lengths is not None:
                    counts = columns[lengths]
                    columns[lengths] = pa.array([len(changed[i]) if i in changed else n
                                                 for i, n in enumerate(counts.to_pylist())], counts.type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return documents.mapInArrow(run, documents.schema)


def _written(spans: str):
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def _count(kind: int):
    return F.size(F.filter("plain_secrets", lambda span: span["kind"] == kind)).cast("long")


def scan_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every document: counts per kind, a digest of the open ones, and all spans."""
    found = scan(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    counts = [_count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written("plain_secrets"), 256).alias("base_sha256"),
                        _written("secrets").alias("spans"))
