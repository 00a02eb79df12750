"""Find credentials in texts, also under layers of encoding.

The plain text is scanned first. Then URL and Unicode escapes are replaced by
what they stand for, escapes of escapes in the same pass; this gives the next
layer, which is scanned and unwrapped in turn, until a layer holds nothing
encoded or has been seen before. Base64 runs
(with what is compressed inside them) wait until no escapes are left, as escapes
may stand for some of their characters. Spans found in a layer are mapped back
to the characters of the original text that they came from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import lzma
import re
import string
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.common import free_name, read_documents, small_batches

#: In the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Stems of the names in ASSIGN; most texts hold none and skip that pattern.
STEMS = ("passw", "secret", "token", "api")

ESCAPES = re.compile(r"(?P<url>(?:%[0-9A-Fa-f]{2})+)|(?P<unicode>(?:\\u[0-9A-Fa-f]{4})+)")
#: An escape that ends a text, and the beginning of one there.
LAST_ESCAPE = re.compile(r"(?:%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4}))\Z")
OPEN_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]?|\\(?:u[0-9A-Fa-f]{0,3})?)\Z")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: A run that an escape follows: the escape may belong to it or not, so both are tried.
BEFORE_ESCAPE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}(?:%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4})")
#: A packed value that grows beyond this is scanned piece by piece as it unpacks, not held whole.
UNPACKED_BYTES = 64 << 20
#: Characters of such a piece, and how many of them the next piece repeats.
PIECE, REPEATED = 16 << 20, 1 << 20
#: What encoded runs are made of.
RUN_CHARACTERS = string.ascii_letters + string.digits + "+/=_%\\-"
#: Encoded bytes unpacked at once; few, as some formats make a thousand times as many of them.
STEP = 64
UNPACK_ERRORS = (zlib.error, OSError, EOFError, ValueError, RecursionError, lzma.LZMAError, zstandard.ZstdError)
OPENERS = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"x\x01", zlib.decompressobj), (b"x\x5e", zlib.decompressobj),
           (b"x\x9c", zlib.decompressobj), (b"x\xda", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ\0", lzma.LZMADecompressor),
           (b"\x28\xb5\x2f\xfd", lambda: zstandard.ZstdDecompressor().decompressobj()))

Span = tuple[int, int, int]  # start, kind, end


def plain_spans(text: str) -> list[Span]:
    """Credentials that stand openly in a text, leftmost first and not overlapping per kind."""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(stem in lower for stem in STEMS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found)


def _opened(chunks: Iterable[bytes], new: Callable) -> Iterator[bytes]:
    """The compressed stream in `chunks`, and streams that follow it, unpacked.

    Raises EOFError after the last bytes if the first stream is cut short.
    """
    stream, whole = new(), False
    for chunk in chunks:
        for at in range(0, len(chunk), STEP):
            data = chunk[at:at + STEP]
            while data:
                try:
                    yield stream.decompress(data)
                except UNPACK_ERRORS:
                    if whole:  # what follows the stream is something else
                        return
                    raise
                if not stream.eof:
                    break
                data, stream, whole = stream.unused_data, new(), True
    if not whole:
        raise EOFError("the stream is cut short")


def _opener(head: bytes) -> Callable | None:
    """What unpacks a stream that starts with `head`; None for other data, also text that starts like a stream."""
    new = next((o for magic, o in OPENERS if head.startswith(magic)), None)
    try:
        return None if new is None or _is_text(codecs.getincrementaldecoder("utf-8")().decode(head)) else new
    except UnicodeDecodeError:
        return new


def _opened_fully(data: bytes) -> Iterator[bytes]:
    """`data` without any of the compressed streams around it, one in the other."""
    chunks, seen = iter([data]), set()
    while True:
        head = b""
        try:
            while len(head) < 1024:
                head += next(chunks)
        except StopIteration:
            pass
        except UNPACK_ERRORS:
            yield head
            raise
        chunks = chain([head], chunks)
        new = _opener(head)
        if new is None:
            yield from chunks
            return
        if head in seen:
            raise ValueError("the stream holds itself")
        seen.add(head)
        chunks = _opened(chunks, new)


def _kinds_within(chunks: Iterable[bytes]) -> set[int]:
    """Kinds of credentials in a text that is read piece by piece.

    A piece repeats the end of the one before, and all of an encoded run that
    goes on, unless the run fills the whole piece.
    """
    decoder, kinds = codecs.getincrementaldecoder("utf-8")("replace"), set()
    parts, new = [], 0

    def scanned() -> str:
        text = "".join(parts)
        kinds.update(KINDS.index(kind) for kind, *_ in find_secrets(text))
        return text

    try:
        for chunk in chunks:
            parts.append(decoder.decode(chunk))
            new += len(parts[-1])
            if new >= PIECE:
                text = scanned()
                run = len(text) - len(text.rstrip(RUN_CHARACTERS))
                parts, new = [text[-(run if REPEATED < run < len(text) else REPEATED):]], 0
    except UNPACK_ERRORS:  # what came before the damage counts
        pass
    scanned()
    return kinds


def _unpacked(data: bytes) -> tuple[bytes, set[int]]:
    """What is compressed in `data`, or `data` itself if nothing is.

    A stream that is cut short or grows too large stays packed; the kinds of
    credentials in what can be read of it come second.
    """
    if _opener(data[:1024]) is None:
        return data, set()
    parts, size, chunks = [], 0, _opened_fully(data)
    try:
        for part in chunks:
            parts.append(part)
            size += len(part)
            if size > UNPACKED_BYTES:
                return data, _kinds_within(chain(parts, chunks))
    except UNPACK_ERRORS:
        return data, _kinds_within(parts)
    return b"".join(parts), set()


def _is_text(text: str) -> bool:
    return all(c.isprintable() or c.isspace() for c in text)


def _unescaped(match: re.Match) -> tuple[str, int, int] | None:
    """A piece's plain text, and how many of its characters stand for how many encoded ones."""
    piece = match[0]
    try:
        if match["url"]:
            text = bytes.fromhex(piece.replace("%", "")).decode()
            ratio = (1, 3) if text.isascii() else (len(text), len(piece))
        else:
            text = bytes.fromhex(piece.replace("\\u", "")).decode("utf-16-be")
            ratio = (1, 6) if 6 * len(text) == len(piece) else (len(text), len(piece))
    except ValueError:
        return None
    return (text, *ratio) if _is_text(text) else None


def _settled(source: str, at: int, stop: int) -> tuple[list[tuple[int, int, str, int, int]], int]:
    """Escapes that stand for parts of other escapes, undone in one pass from `at` to `stop` or beyond.

    ASCII characters are put on a stack; when its top is an escape, what this
    stands for takes its place, and may complete another one. Returns the pieces
    decoded, as `Layer` takes them, and where the pass ended.
    """
    stack: list[tuple[str, int, int]] = []  # character, and the part of the source that it came from
    while True:
        top = "".join(c for c, *_ in stack[-6:])
        found = LAST_ESCAPE.search(top)
        char = chr(int(found[1] or found[2], 16)) if found else ""
        if found and char.isascii() and _is_text(char):
            part = stack[-len(found[0]):]
            del stack[-len(found[0]):]
            stack.append((char, part[0][1], part[-1][2]))
        elif at < len(source) and (at < stop or OPEN_ESCAPE.search(top)):
            stack.append((source[at], at, at + 1))
            at += 1
        else:
            return [(start, end, char, 1, end - start) for char, start, end in stack if end > start + 1], at


def _escapes(source: str) -> Iterator[tuple[int, int, str, int, int]]:
    """Escaped pieces of a text: start, end, plain text, and how many of its characters stand for how many escaped ones."""
    match = ESCAPES.search(source)
    while match:
        found, end = _unescaped(match), match.end()
        if found and ("%" in found[0] or "\\" in found[0]):
            pieces, end = _settled(source, match.start(), end)
            yield from pieces
        elif found:
            yield (match.start(), end, *found)
        match = ESCAPES.search(source, end)


def _decoded(match: re.Match) -> tuple[tuple[str, int, int] | None, set[int]]:
    """As `_unescaped`, for a base64 run; and the kinds of credentials in a packed value that stays as it is."""
    piece = match[0]
    body = piece.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return None, set()
    out, kinds = _unpacked(data)
    try:
        text = out.decode()
    except UnicodeDecodeError:
        return None, kinds
    if kinds or not _is_text(text):
        return None, kinds
    return (text, *((3, 4) if out is data and text.isascii() else (max(1, len(text)), len(piece)))), kinds


class Layer:
    """A text made from another by decoding its escapes or its base64 runs."""

    def __init__(self, source: str, escapes: bool):
        self.starts: list[int] = []  # of each decoded piece in this layer
        self.pieces: list[tuple[int, int, int, int, int]] = []  # its end here; its source's start, end; the ratio
        self.packed: list[Span] = []  # credentials in packed values that stay, as spans of the source
        parts, at, length = [], 0, 0
        for start, end, text, here, there in _escapes(source) if escapes else self._base64(source):
            parts += [source[at:start], text]
            length += start - at
            self.starts.append(length)
            length += len(text)
            self.pieces.append((length, start, end, here, there))
            at = end
        self.text = "".join(parts) + source[at:] if parts else source

    def _base64(self, source: str) -> Iterator[tuple[int, int, str, int, int]]:
        for m in BASE64.finditer(source):
            found, kinds = _decoded(m)
            self.packed += [(m.start(), kind, m.end()) for kind in sorted(kinds)]
            if found:
                yield (m.start(), m.end(), *found)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """The characters of the source that the characters from `start` to `end` came from."""
        def at(i: int, last: bool) -> int:
            k = bisect_right(self.starts, i) - 1
            if k < 0:
                return i + last
            stop, left, right, here, there = self.pieces[k]
            if i >= stop:
                return right + i - stop + last
            return min(right, left + ((i - self.starts[k]) // here + last) * there)
        return at(start, False), at(end - 1, True)


def _layers(text: str) -> list[Layer]:
    """What `text` may stand for, the likeliest last."""
    escapes = Layer(text, escapes=True)
    if not escapes.pieces:
        return [Layer(text, escapes=False)]
    return [Layer(text, escapes=False), escapes] if BEFORE_ESCAPE.search(text) else [escapes]


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, layer) of every credential; layer 0 is the plain text.

    Positions are code points of `text`. A span from a deeper layer is added
    unless one of its kind covers it already. Null reads as empty.
    """
    text = text or ""
    spans = {s: 0 for s in plain_spans(text)}

    def add(found: list[Span], layers: tuple[Layer, ...], depth: int) -> None:
        if not found:
            return
        starts, reach = [[] for _ in KINDS], [[] for _ in KINDS]  # where known spans start, and how far any goes by then
        for start, kind, end in sorted(spans):
            starts[kind].append(start)
            reach[kind].append(max(end, reach[kind][-1] if reach[kind] else 0))
        furthest = [0] * len(KINDS)  # of the new spans, which come in order
        for start, kind, end in found:
            for below in reversed(layers):
                start, end = below.source_span(start, end)
            before = bisect_right(starts[kind], start)
            if end > max(furthest[kind], reach[kind][before - 1] if before else 0):
                spans[start, kind, end] = depth
                furthest[kind] = end

    waiting, seen = [(layer,) for layer in _layers(text)], {text}
    while waiting:
        layers = waiting.pop()
        top = layers[-1]
        add(top.packed, layers[:-1], len(layers))
        if top.text not in seen:
            seen.add(top.text)
            add(plain_spans(top.text), layers, len(layers))
            waiting += [(*layers, layer) for layer in _layers(top.text)]
    return [(KINDS[kind], start, end, spans[start, kind, end]) for start, kind, end in sorted(spans)]


def with_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """`docs` with the array column `into` (longer if the name is taken) of the credentials in each whole text."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,layer:int>>")
    def secrets_of(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "layer")
        return pd.Series([[dict(zip(names, s)) for s in find_secrets(t)] for t in texts], dtype=object)

    return docs.withColumn(free_name(docs, into), secrets_of(F.col(text_col)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: plain credentials by kind, a checksum of their spans, and all spans."""
    found = with_secrets(read_documents(spark, base_dir).select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["layer"] == 0)
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
