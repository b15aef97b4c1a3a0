"""Find credentials in texts, also inside encoded and compressed parts.

A text is a layer on a work list. Each layer is scanned for credentials and for encoded
parts (URL escapes, Unicode escapes, base64, and gzip or zlib data inside base64, however often
compressed); every
decoded part becomes a layer of its own. Content already seen at the same place of the document
is not unwrapped again, so the list empties. Each finding is mapped to the span of the original
text that holds it.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quarry.session import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(
    r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});"
)
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
WRAPPED = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)+={0,2}")
URL_SAFE = str.maketrans("-_", "+/")
CHUNK_BYTES = 1 << 22
HEAD_BYTES = 1024

FINDINGS = pa.list_(
    pa.struct(
        [
            ("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()),
            ("kind", pa.string()), ("value", pa.string()), ("layer", pa.string()),
        ]
    )
)


def credentials(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind number, start, end) of every credential written out in ``text``; matches of one
    kind never overlap."""
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= 6:
                yield 0, match.start(), match.end()
    if "AKIA" in text:
        for match in ACCESS.finditer(text):
            yield 1, match.start(), match.end()
    for match in HEX.finditer(text):
        yield 2, match.start(), match.end()


def _readable(data: bytes) -> str | None:
    """``data`` as text if it is UTF-8 without control characters."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if text.isprintable() or not re.search(r"[\x00-\x08\x0e-\x1f\x7f]", text) else None


def _is_compressed(data: bytes) -> bool:
    """Whether ``data`` starts like gzip or zlib data."""
    return data[:2] == b"\x1f\x8b" or data[:1] == b"x" and int.from_bytes(data[:2]) % 31 == 0


def _member(data: bytes, more: Iterator[bytes], rest: list[bytes]) -> Iterator[bytes]:
    """Content of the gzip or zlib member that starts with ``data`` and goes on in ``more``, in
    chunks; what follows a complete member is put into ``rest``."""
    unpacker = zlib.decompressobj(wbits=47)
    try:
        while not unpacker.eof:
            chunk = unpacker.decompress(data, CHUNK_BYTES)
            data = unpacker.unconsumed_tail
            if chunk:
                yield chunk
            elif not data and not unpacker.eof:
                data = next(more, b"")
                if not data:
                    return
    except zlib.error:
        return
    rest.append(unpacker.unused_data)


def _inflated(data: bytes, more: Iterator[bytes], depth: int = 0, outer: tuple[bytes, ...] = ()) -> Iterator[tuple[int, str]]:
    """(times compressed, text) of all that lies in ``data`` and ``more``, member by member.

    Texts come in chunks that overlap by 4,096 bytes, so that highly compressed data never lies
    in memory whole. Data that unpacks to itself is left once it repeats.
    """
    while True:
        while len(data) < HEAD_BYTES and (piece := next(more, b"")):
            data += piece
        member = data.lstrip(b"\0")  # members may be padded
        if not _is_compressed(member):
            break
        if member[:HEAD_BYTES] in outer:
            return
        rest: list[bytes] = []
        content = _member(member, more, rest)
        start = next(content, b"")
        if not start and not rest:
            break  # a text that only looks compressed
        yield from _inflated(start, content, depth + 1, (*outer, member[:HEAD_BYTES]))
        for _ in content:
            pass
        if not rest:
            return
        data = rest[0]
    kept = b""
    while data:
        yield depth, (kept + data).decode("utf-8", "ignore")
        kept, data = (kept + data)[-4096:], next(more, b"")


def _decoded(part: str) -> bytes:
    """Content of base64 in either alphabet, with or without padding; empty if it is none."""
    part = part.rstrip("=")
    if part.isalpha() and (part.islower() or part.istitle()):
        return b""  # a long word
    try:
        return base64.b64decode(part.translate(URL_SAFE) + "=" * (-len(part) % 4))
    except binascii.Error:
        return b""


def _opened(data: bytes) -> Iterator[tuple[str, str]]:
    """(encoding, text) of what base64 data holds."""
    if _is_compressed(data):
        for depth, content in _inflated(data, iter(())):
            if depth:
                yield "/".join(["compressed"] * depth), content
    if content := _readable(data):
        yield "base64", content


def _wrapped_blocks(text: str) -> Iterator[re.Match]:
    """Matches of ``WRAPPED``. They start where base64 does, which is much faster to find."""
    at = 0
    while first := BASE64.search(text, at):
        block = WRAPPED.match(text, first.start())
        if block:
            yield block
        at = (block or first).end()


def _wrapped(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, encoding, content) of base64 that is wrapped into lines of one length, the
    last one possibly shorter."""
    for block in _wrapped_blocks(text):
        lines = [(m.start(), m.end(), m[0]) for m in re.finditer(r"[^\s=]+=*", block[0])]
        at = 0
        while at < len(lines) - 1:
            width, end = len(lines[at][2]), at + 1
            while end < len(lines) and len(lines[end][2]) == width:
                end += 1
            # The next line ends the data, or is a word that follows it; a short one can be either.
            ends = [end + 1] if end < len(lines) and len(lines[end][2]) < width else []
            for last in [*ends, end] if width >= 16 else []:
                if last - at < 2:
                    continue
                found = False
                for encoding, content in _opened(_decoded("".join(line for _, _, line in lines[at:last]))):
                    found = True
                    yield block.start() + lines[at][0], block.start() + lines[last - 1][1], encoding, content
                if found and (len(lines[last - 1][2]) >= 16 or "=" in lines[last - 1][2]):
                    break
            at = end


def _url_character(match: re.Match) -> str | None:
    return _readable(bytes.fromhex(match[0].replace("%", "")))


def _unicode_character(match: re.Match) -> str | None:
    code = int(next(g for g in match.groups() if g), 10 if match[5] else 16)
    return None if code > 0x10FFFF or 0xD800 <= code < 0xE000 else chr(code)


def _substituted(
    text: str, escapes: re.Pattern, decode: Callable[[re.Match], str | None]
) -> tuple[str, np.ndarray] | None:
    """``text`` with its escapes decoded and, for every character and the end, its place in
    ``text``; None if nothing could be decoded."""
    parts, places, at = [], [], 0
    for match in escapes.finditer(text):
        if content := decode(match):
            parts += [text[at : match.start()], content]
            step = (match.end() - match.start()) / len(content)
            places += [
                np.arange(at, match.start()),
                match.start() + (np.arange(len(content)) * step).astype(np.int64),
            ]
            at = match.end()
    if not parts:
        return None
    return "".join([*parts, text[at:]]), np.concatenate([*places, np.arange(at, len(text) + 1)])


def unwrap(text: str) -> Iterator[tuple[str, str, np.ndarray | None, int, int]]:
    """Decoded parts of ``text``: (encoding, content, places, start, end).

    ``places``, if given, has for each decoded character, and for the end, its place in
    ``text``; without it the content belongs to the span from start to end as a whole. Wrapped
    base64 is decoded line by line and as a whole, since each line may also be data of its own.
    """
    if "%" in text and (decoded := _substituted(text, URL_ESCAPES, _url_character)):
        yield "url", *decoded, 0, len(text)
    if ("\\" in text or "&#" in text) and (
        decoded := _substituted(text, UNICODE_ESCAPE, _unicode_character)
    ):
        yield "unicode", *decoded, 0, len(text)
    for match in BASE64.finditer(text):
        for encoding, content in _opened(_decoded(match[0])):
            yield encoding, content, None, match.start(), match.end()
    for start, end, encoding, content in _wrapped(text):
        yield encoding, content, None, start, end


def find_in_text(text: str) -> list[dict]:
    """Credentials of ``text`` and of all its layers, by start and kind.

    ``layer`` tells the encodings passed on the way in, outermost first; it is empty for
    findings written out in the text. A credential that several layers show at the same place is
    reported once, from the outermost of them.

    Each layer is searched to its core before the next one is decoded, so that only the layers
    around the current one lie in memory. Of earlier ones a hash is kept.
    """
    found: dict[tuple[int, int, int], tuple[int, dict]] = {}
    seen: dict[tuple[int, int, int, int], int] = {}
    work = [iter([("", text, None, 0, len(text))])]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        path, content, _, first, last = layer
        depth, known = len(work), (hash(content), len(content), first, last)
        if seen.get(known, depth + 1) <= depth:
            continue
        seen[known] = depth
        for kind, start, end in credentials(content):
            first, last = _place(layer, start, end)
            if (first, kind, last) not in found or found[first, kind, last][0] > depth:
                found[first, kind, last] = depth, {
                    "start": first, "rank": kind, "end": last, "kind": KINDS[kind],
                    "value": content[start:end], "layer": path,
                }
        work.append(_inner_layers(layer))
    return [found[key][1] for key in sorted(found)]


Layer = tuple[str, str, np.ndarray | None, int, int]


def _place(layer: Layer, start: int, end: int) -> tuple[int, int]:
    """The span of the whole text that holds the characters from ``start`` to ``end`` of a layer."""
    path, _, places, outer_start, outer_end = layer
    if not path:
        return start, end
    return (outer_start, outer_end) if places is None else (int(places[start]), int(places[end]))


def _inner_layers(layer: Layer) -> Iterator[Layer]:
    """(encodings, content, places in the whole text, start, end) of each decoded part of a layer."""
    path, content, places, _, _ = layer
    for encoding, inner, inside, start, end in unwrap(content):
        if inside is not None and path:
            inside = None if places is None else places[inside]
        yield f"{path}/{encoding}".strip("/"), inner, inside, *_place(layer, start, end)


@F.arrow_udf(from_arrow_type(FINDINGS))
def find_credentials(texts: pa.Array) -> pa.Array:
    """Findings of each text; none for a null text. Positions count code points."""
    return pa.array([find_in_text(text.as_py() or "") for text in texts], FINDINGS)


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(
        F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def credential_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of the credentials in each document; the counts and the digest
    cover those written out in the text, ``spans`` those in encoded parts as well."""
    found = docs.select("doc_id", find_credentials.asNondeterministic()("text").alias("findings"))
    plain = F.filter("findings", lambda s: s["layer"] == "")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(span_list(plain), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
    )


def run_credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, encoded ones included."""
    return credential_report(read_table(spark, data_dir, "documents"))
