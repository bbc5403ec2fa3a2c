"""Secrets in texts: fixed formats, and strings that nothing around explains.

Assignments to names such as "password", cloud access keys and long hexadecimal
digests are found by their formats. Other long strings that stand near words
such as "bearer" or "private key" are compressed: names in code are made of
parts that the text around them or other names hold too, so they take few
bytes, while a random key takes about a byte per character and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.llm.batches import add_columns, slices, texts_of

KINDS = ("assign", "access", "hex", "novel")
SPANS = "array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                ("novelty", pa.float64())]))

# Letters of the fixed formats are ASCII, in either case for names.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS = 8, 16

# Words that announce a secret, and what they all contain, in lower case.
SENSITIVE = re.compile(r"pass(?:word|wd|phrase)|pwd|secret|token|bearer|authorization|credential"
                       r"|(?:api|access|private|signing|encryption)[ _-]?key", re.I | re.A)
HINTS = ("pass", "pwd", "secret", "token", "bearer", "authorization", "credential", "key")
# A string of key characters, and how far after such a word it can begin.
LEAST_KEY = 16
KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
REACH = 80
GAP = re.compile(r"[\s.]*")
# Characters on each side that a string is compressed against.
AROUND = 200
# Bytes per character from which a string counts as random. Keys of random
# letters and digits take 0.8 to 1.2, names in code 0.4 to 0.7.
NOVELTY = 0.75
# Parts of names in the dictionary at most, most frequent first, and how many
# different names must share a part.
PARTS = 4000
LEAST_NAMES = 3
NAME = re.compile(r"[A-Za-z0-9_]{8,}")
PART = "[A-Z][a-z]{3,}|[a-z]{4,}|[A-Z]{4,}"

Span = tuple[str, int, int, float | None]


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed formats by start, then kind. They may overlap."""
    spans, lower = [], text.lower()
    if any(hint in lower for hint in ("passw", "secret", "token", "api")):
        spans += [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    if "AKIA" in text:
        spans += [("access", *m.span(), None) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    spans += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _mixed(key: str) -> bool:
    """Whether a string has digits and letters and often changes between capital
    letters, small letters and digits, as random ones do."""
    kinds = [2 if c.isdigit() else c.isupper() for c in key if c.isalnum()]
    return 2 in kinds and len({*kinds}) > 1 and 4 * sum(a != b for a, b in zip(kinds, kinds[1:])) >= len(key)


def candidates(text: str, taken: Sequence[Span]) -> Iterator[tuple[int, int]]:
    """Mixed strings near a sensitive word and outside the taken spans. A string
    that follows another one after blank space or dots is near too, as in the lines of a key."""
    lower, done = text.lower(), 0
    if not any(hint in lower for hint in HINTS):
        return
    free = iter(taken)
    span = next(free, None)
    for word in SENSITIVE.finditer(text):
        at, limit = max(done, word.end()), word.end() + REACH
        while found := KEY.search(text, at, limit + LEAST_KEY):
            start, end = KEY.match(text, found.start()).span()
            at = done = end
            while span and span[2] <= start:
                span = next(free, None)
            if (not span or span[1] >= end) and text[start - 1:start] != "@" and _mixed(text[start:end]):
                yield start, end
                limit = max(limit, GAP.match(text, end, end + LEAST_KEY).end())


class Novelty:
    """Compressed bytes per character that a string adds to the text around it."""

    def __init__(self, parts: Sequence[str]):
        # Compressors reach the end of a dictionary at the least cost.
        names = " ".join(reversed(parts)).encode()
        primed = zstandard.ZstdCompressionDict(names, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(names) >= 8 else None
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
        self.common = " ".join(parts[:AROUND // 8])

    def _size(self, text: str) -> int:
        return len(self.packer.compress(text.encode()))

    def of(self, text: str, start: int, end: int) -> float:
        """Other keys around, this one's repeats included, explain nothing."""
        around = KEY.sub(" ", text[end:end + AROUND]) + " " + KEY.sub(" ", text[max(0, start - AROUND):start])
        known = f"{self.common} {around}"
        return (self._size(known + text[start:end]) - self._size(known)) / (end - start)


def _names(text: str) -> set[str]:
    """Names of code near sensitive words, and what looks like them."""
    if not any(hint in text.lower() for hint in HINTS):
        return set()
    near = [text[max(0, m.start() - AROUND):m.end() + AROUND] for m in SENSITIVE.finditer(text)]
    return {name for part in near for name in NAME.findall(part) if not HEX.fullmatch(name)}


def fit_parts(documents: DataFrame, text: str = "text") -> list[str]:
    """Parts that several names of code share, the most frequent first.

    The names stand near sensitive words, in all documents. Each name counts
    once however many documents repeat it, so no group of copies decides what is
    known. At most PARTS parts reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                found = {name for own in texts_of(rows, text) for name in _names(own)}
                yield pa.record_batch({"name": pa.array(sorted(found), pa.string())})

    names = documents.select(text).mapInArrow(run, "name string").distinct()
    parts = names.select(F.explode(F.array_distinct(F.regexp_extract_all("name", F.lit(PART), F.lit(0)))).alias("part"))
    shared = parts.groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_NAMES)
    return [row.part for row in shared.orderBy(F.desc("n"), "part").limit(PARTS).collect()]


def spans_of(novelty: Novelty, text: str) -> list[Span]:
    """All spans of a text: the fixed formats, then the novel strings."""
    spans = fixed_spans(text)
    for start, end in candidates(text, spans):
        value = novelty.of(text, start, end)
        if value >= NOVELTY:
            spans.append(("novel", start, end, value))
    return spans


def find_secrets(documents: DataFrame, parts: Sequence[str], text: str = "text", spans: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text as an array of spans.

    A span has its kind (assign, access, hex, novel), start and end in code
    points, end exclusive. Spans of the fixed formats come first, by start and
    kind; they can overlap each other. Novel strings follow by start, with the
    bytes per character that they take; they overlap no other span. `parts` comes
    from fit_parts; without any, more names of code count as novel. NULL and empty
    texts have no secrets. Every row stays; a column named as `spans` is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(list(parts))

    def prepare():
        novelty = Novelty(sent.value)
        return lambda rows: [pa.array([[dict(zip(("kind", "start", "end", "novelty"), span)) for span in spans_of(novelty, t)]
                                       for t in texts_of(rows, text)], SPAN_TYPE)]

    return add_columns(documents, text, f"`{spans}` {SPANS}", prepare)
