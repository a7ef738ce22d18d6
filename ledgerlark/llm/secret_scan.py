"""Secrets in texts: assigned passwords, access keys, long hexadecimal strings, random strings.

Known forms are found by pattern. A random string is found by how badly it compresses: a
vocabulary learned from ordinary text spends a token on one or two of its characters, while words,
names and paths need far fewer tokens. Words joined to a random string, as in addresses and
settings, would hide it, so the parts between separators are tested as well as the whole. Digests
of the usual lengths, UUIDs and plain numbers look random too, but are no secrets in themselves,
and are left out of that test.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.storage import extended, table, vocabulary_path
from ledgerlark.llm.token_counts import encoding

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)")
#: Part of every assignment, in lower case: a text without any of them needs no search.
NAMES = ("passw", "secret", "token", "api")
LEAST_VALUE = 8
#: Unbroken strings long enough for an access key, a hexadecimal or a random string.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_STRING = re.compile(r"[0-9a-f]{32,}")

#: A random string has at least this length, both letters and digits, and fewer characters a token.
LEAST_RANDOM = 20
CHARS_PER_TOKEN = 2.0
#: Hexadecimal digests by length (MD5, SHA-1, SHA-2) and UUIDs.
DIGEST = (r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}"
          r"|[0-9A-Fa-f]{128}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})")
#: Digests, and numbers with separators.
IDENTIFIER = re.compile(rf"{DIGEST}|[0-9+/_.=-]+")
#: Parts of a string between separators; a digest is one part.
PART = re.compile(rf"(?P<digest>{DIGEST}(?![A-Za-z0-9]))|[A-Za-z0-9]+")
#: Shorter parts say little: they neither begin nor end a random string.
LEAST_PART = 4

Span = tuple[int, int, str]


def _compresses_badly(string: str, tokens: tiktoken.Encoding) -> bool:
    return len(string) < CHARS_PER_TOKEN * len(tokens.encode_ordinary(string))


def _looks_random(string: str, tokens: tiktoken.Encoding) -> bool:
    return (len(string) >= LEAST_RANDOM and any(map(str.isdigit, string))
            and any(map(str.isalpha, string)) and not IDENTIFIER.fullmatch(string)
            and _compresses_badly(string, tokens))


class Covered:
    """The stretches of a text that spans cover, joined where they meet."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end, _ in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        place = bisect_right(self.ends, start)
        return place < len(self.starts) and self.starts[place] < end


def _random_strings(text: str, start: int, end: int, taken: Covered,
                    tokens: tiktoken.Encoding) -> Iterator[tuple[int, int]]:
    """The whole of an unbroken string if it looks random, else the stretches of it that do.

    A stretch consists of neighbouring parts that compress badly, since random strings may contain
    separators. Words, digests and spans that are ``taken`` end it.
    """
    string = text[start:end].strip("/_.=-+")
    if len(string) < LEAST_RANDOM:
        return
    start = text.index(string, start)
    end = start + len(string)
    if not taken.meets(start, end) and _looks_random(string, tokens):
        yield start, end
        return
    stretches: list[tuple[int, int]] = []
    open_stretch = False
    for part in PART.finditer(text, start, end):
        a, b = part.span()
        if part["digest"] or taken.meets(a, b):
            open_stretch = False
        elif _compresses_badly(part[0], tokens):
            stretches.append((stretches.pop()[0] if open_stretch else a, b))
            open_stretch = True
        elif b - a >= LEAST_PART:
            open_stretch = False
    yield from ((a, b) for a, b in stretches if _looks_random(text[a:b], tokens))


def find_secrets(text: str, tokens: tiktoken.Encoding) -> list[Span]:
    """Start, end and kind of every secret, in characters, by start and then kind."""
    found: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text)
                  if len(m[2]) >= LEAST_VALUE]
    strings = [(m.start(), m.end()) for m in RUN.finditer(text)]
    for start, end in strings:
        for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX_STRING)):
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text, start, end)]
    taken = Covered(found)
    for start, end in strings:
        found += [(a, b, "random") for a, b in _random_strings(text, start, end, taken, tokens)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def redact(text: str, spans: list[Span], mark: str) -> str:
    """Replace the spans, joined where they overlap, by a mark."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, vocabulary: str, text: str = "text",
                 mark: str | None = None) -> DataFrame:
    """Add ``secrets``: an array of ``start``, ``end`` (exclusive) and ``kind``, in characters.

    With ``mark``, every secret in the text is replaced by it, and a text without any stays as it
    is. A null text stays null and has no secrets. Rows and other columns stay; an existing
    ``secrets`` column is replaced; an empty table stays empty. ``vocabulary`` is a tiktoken rank
    file of about 1 MB, whatever the corpus, which the driver reads and broadcasts.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("secrets")
    place = docs.columns.index(text)
    schema = extended(docs, secrets="array<struct<start: int, end: int, kind: string>>")
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                     ("kind", pa.string())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks.value)
        for batch in batches:
            spans, texts = [], []
            for value in batch.column(place):
                content = value.as_py()
                found = find_secrets(content or "", tokens)
                spans.append([dict(zip(("start", "end", "kind"), span)) for span in found])
                if mark is not None:
                    texts.append(redact(content, found, mark) if found else content)
            columns = list(batch.columns)
            if mark is not None:
                columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, spans_type)],
                                             names=schema.names)

    return docs.mapInArrow(run, schema)


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans as kind:start:end."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = scan_secrets(docs, vocabulary_path("byte_bpe_50k.tiktoken")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"), counts[3])
