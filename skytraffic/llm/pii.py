"""Personal data in texts: fixed formats, and a trained tagger for variants.

E-mail addresses, IP addresses, payment card numbers and international phone
numbers are found by their formats. A character tagger, trained on spans of
those kinds, finds further ones that the formats miss. Texts are cut into
windows that overlap by half; a span counts if a window holds it whole, and of
spans that overlap across windows the earliest, then longest, stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.llm.batches import add_columns, free_name, texts_of
from skytraffic.llm.tagger import WIDTH, SpanTagger

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: bigint, end: bigint, learned: boolean>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                ("learned", pa.bool_())]))
# The bound of what the driver learns from: texts that hold personal data.
SAMPLE_TEXTS = 600
# How often each of them is cut into windows, at other places each time.
CUTS = 4
# Digits of the shortest phone number.
LEAST_DIGITS = 7

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
NOT_DIGIT = re.compile(r"[^0-9]+")
# Digits grouped as on cards: no group but the last has fewer than four.
CARD_GROUPS = re.compile(r"[0-9]{4,}(?:[ -][0-9]{4,})*(?:[ -][0-9]+)?")
# How phone numbers are written without an international prefix; 9 is any digit.
NATIONAL = ("(999) 999-9999", "999-999-9999", "999.999.9999", "999 999 9999", "9999999999", "099 9999 9999", "0999 999 9999",
            "099-9999-9999")
DATE = re.compile(r"(?<![0-9])(?:[12][0-9]{3}([-./ ])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./ ])[0-9]{1,2}\2[12][0-9]{3})(?![0-9])")
# Nothing tells these from amounts, ids and periods. Ten digits can be a phone
# number, unless they begin like a time in seconds.
PLAIN = re.compile(r"(?![02-9][0-9]{9}\Z)[0-9]+(?:[.,][0-9]+)?|[0-9]{1,3}(?:[ .,][0-9]{3})+|[12][0-9]{3}-[12][0-9]{3}")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = [int(d) for d in NOT_DIGIT.sub("", text)[:20]]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(NOT_DIGIT.sub("", text)) <= 15


def _looks_like(kind: str, text: str) -> bool:
    """Whether invalid digits still have the full format of their kind. Shorter
    or otherwise grouped numbers don't: they can be national phone numbers."""
    return kind != "card" or 13 <= len(NOT_DIGIT.sub("", text)) <= 19 and CARD_GROUPS.fullmatch(text) is not None


def fixed_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed formats by kind and start, and look-alikes of a full
    format whose digits are not valid. Runs in time proportional to the text's
    length."""
    spans = list(_emails(text))
    rejected = []
    for kind, pattern, valid in (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
        for found in pattern.finditer(text):
            if valid(found[0]):
                spans.append((kind, *found.span()))
            elif _looks_like(kind, found[0]):
                rejected.append((kind, *found.span()))
    return spans, rejected


def window_starts(places: Sequence[int]) -> list[int]:
    """Starts of the half-overlapping windows that hold any of the places."""
    half = WIDTH // 2
    return sorted({max(0, p // half - back) * half for p in places for back in (0, 1)})


def _ordinary_number(draw: np.random.Generator) -> str:
    """A date, an amount, a plain number, a range of years or a book number."""
    year, other, month, day = (int(draw.integers(*b)) for b in ((1900, 2100), (1900, 2100), (1, 13), (1, 29)))
    number = int(draw.integers(10 ** int(draw.integers(2, 10))))
    return str(draw.choice([
        f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{year}-{month:02}-{day:02} {day:02}:{month:02}",
        f"{number}", f"{number:,}", f"{number / 100:.2f}", f"{number:,}".replace(",", " "), f"({year})", f"{year}-{other}",
        f"978-{day % 10}-{month + 10}-{number % 10 ** 6:06}-{year % 10}"]))


def _variant(draw: np.random.Generator) -> tuple[str, str]:
    """Personal data that the fixed formats miss: a phone number as written
    within a country, or an e-mail address in a local network."""
    if draw.random() < 0.75:
        return "phone", str(draw.choice(NATIONAL))
    names = ["".join(draw.choice(list("abcdefghijklmnop"), int(draw.integers(2, 10)))) for _ in range(3)]
    return "email", f"{names[0]}{draw.choice(['', '.' + names[1], '7', '42'])}@{names[2]}"


def training_windows(texts: Sequence[str], seed: int = 0) -> tuple[list[str], np.ndarray]:
    """Windows with tags from texts and the spans of their fixed formats.

    Each span gives a window as it is, one with a variant in its place that the
    fixed formats miss, and one with an ordinary number there, which is none.
    """
    windows, tags, draw = [], [], np.random.default_rng(seed)

    def add(window: str, spans: Sequence[Span]) -> None:
        own = np.zeros(WIDTH, np.int64)
        for kind, start, end in spans:
            if start >= 0 and end <= WIDTH and not own[start:end].any():
                own[start:end] = 2 * KINDS.index(kind) + 2
                own[start] -= 1
        windows.append(window[:WIDTH])
        tags.append(own)

    for text in texts:
        spans, _ = fixed_spans(text)
        for kind, start, end in spans:
            if any(k != kind and s <= start and end <= e for k, s, e in spans):
                continue  # digits of a longer span
            left = max(0, start - int(draw.integers(0, max(WIDTH // 2, WIDTH - end + start))))
            add(text[left:], [(k, s - left, e - left) for k, s, e in spans])
            if any(s < end + WIDTH and e > left and (s, e) != (start, end) for _, s, e in spans):
                continue
            before, after = text[left:start], text[end:end + WIDTH * (draw.random() < 0.8)]  # or the end of a text
            other, value = _variant(draw)
            add(f"{before}{value}{after}", [(other, len(before), len(before) + len(value))])
            add(f"{before}{_ordinary_number(draw)}{after}", [])
        for found in SIGN.finditer(text):  # one window without personal data
            left = max(0, found.start() - int(draw.integers(0, WIDTH)))
            if not any(s < left + WIDTH and e > left for _, s, e in spans):
                add(text[left:], [])
                break
    return windows, np.array(tags, np.int64).reshape(-1, WIDTH)


def fit_tagger(documents: DataFrame, text: str = "text", sample: int = SAMPLE_TEXTS) -> SpanTagger | None:
    """Train on the surroundings of personal data in at most `sample` texts.

    All texts that hold an @ or three digits are dealt to `sample` buckets by
    their hash, and each bucket gives one. Only the text around such a sign is
    sent to the driver. Returns None if the documents hold nothing to learn from.
    """
    at = F.regexp_instr(text, F.lit("[0-9]{2}[ .)-]?[0-9]|@"))
    near = F.substring(F.col(text), F.greatest(at - 150, F.lit(1)), F.lit(500))
    rows = documents.where(at > 0).select(F.xxhash64(text).alias("draw"), near.alias("near"))
    drawn = rows.groupBy(F.pmod("draw", F.lit(sample)).alias("bucket")).agg(F.min(F.struct("draw", "near")).alias("first"))
    drawn = drawn.orderBy("bucket").select("first.near")
    windows, tags = training_windows([row.near for row in drawn.collect()] * CUTS)
    if not tags.any():
        return None
    tagger = SpanTagger(KINDS)
    tagger.train(windows, tags)
    return tagger


def _whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with all of the address that it begins and ends in, however long."""
    while start and text[start - 1] in LOCAL:
        start -= 1
    while text[end:end + 1].isalnum():
        end += 1
    return start, end


def _plausible(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a learned span can be real: no part of a longer word or number,
    no date and no plain number. Every valid IP address has the fixed format already."""
    span = text[start:end]
    if text[start - 1:start].isalnum() or text[end:end + 1].isalnum():
        return False
    if kind == "phone":
        return LEAST_DIGITS <= len(NOT_DIGIT.sub("", span)) <= 15 and not (DATE.search(span) or PLAIN.fullmatch(span))
    return kind == "email" and "@" in span[1:-1] and len(span.split()) == 1 or kind == "card" and _is_card(span)


def learned_spans(tagger: SpanTagger, texts: Sequence[str], taken: Sequence[list[Span]]) -> list[list[Span]]:
    """Spans the tagger finds in each text outside the `taken` ones.

    Only windows with an @ or the digits of a phone number outside taken spans
    are read: without them, there is nothing left to find.
    """
    jobs, free = [], []
    for number, (text, spans) in enumerate(zip(texts, taken)):
        open_ = np.ones(len(text) if spans else 0, bool)
        for _, start, end in spans:
            open_[start:end] = False
        free.append(open_)
        places = [m.start() for m in SIGN.finditer(text) if not spans or open_[m.start()]]
        for start in window_starts(places):
            inside = places[bisect_left(places, start):bisect_left(places, start + WIDTH)]
            if len(inside) >= LEAST_DIGITS or any(text[p] == "@" for p in inside):
                jobs.append((number, start))
    found: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(jobs), 1024):
        part = jobs[first:first + 1024]
        tags = tagger.tags([texts[n][s:s + WIDTH] for n, s in part])
        for row in np.flatnonzero(tags.any(axis=1)):
            number, left = part[row]
            text, size = texts[number], min(WIDTH, len(texts[number]) - left)
            own = tags[row, :size]
            for start in np.flatnonzero(own % 2 == 1):
                end = start + 1
                while end < size and own[end] == own[start] + 1:
                    end += 1
                kind, span = KINDS[own[start] // 2], (left + int(start), left + int(end))
                whole = (start > 0 or left == 0) and (end < size or span[1] == len(text))
                if kind == "email":
                    span, whole = _whole_address(text, *span), True
                if whole and _plausible(kind, text, *span) and free[number][slice(*span)].all():
                    found[number].append((kind, *span))
    return [_reconciled(spans) for spans in found]


def _reconciled(spans: list[Span]) -> list[Span]:
    """Of overlapping spans from different windows the earliest, then longest."""
    kept: list[Span] = []
    for span in sorted(set(spans), key=lambda s: (s[1], -s[2], s[0])):
        if not kept or kept[-1][2] <= span[1]:
            kept.append(span)
    return kept


def spans_of(tagger: SpanTagger | None, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
    """Kind, start, end and whether it is learned, of each text's spans."""
    fixed = [fixed_spans(t) if SIGN.search(t) else ([], []) for t in texts]
    more = learned_spans(tagger, texts, [a + b for a, b in fixed]) if tagger else [[] for _ in texts]
    return [[(*s, False) for s in spans] + [(*s, True) for s in sorted(extra, key=lambda s: (KINDS.index(s[0]), s[1]))]
            for (spans, _), extra in zip(fixed, more)]


def find_personal_data(documents: DataFrame, tagger: SpanTagger | None, text: str = "text",
                       spans: str = "pii") -> DataFrame:
    """Add the personal data of every whole text as an array of spans.

    A span has its kind, start and end (in code points, end exclusive) and
    whether the tagger found it. Spans of the fixed formats come first, then
    learned ones; both are ordered by kind (email, ip, card, phone) and start.
    Spans of different fixed formats may overlap; learned ones overlap no other
    span and no look-alike of a full format whose digits are invalid. NULL and empty texts have
    none. Every row stays; a column named as `spans` is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tagger)

    def prepare():
        return lambda rows: [pa.array([[dict(zip(("kind", "start", "end", "learned"), span)) for span in found]
                                       for found in spans_of(sent.value, texts_of(rows, text))], SPAN_TYPE)]

    return add_columns(documents, text, f"`{spans}` {SPANS}", prepare)


def redact(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    """Replace each span, or run of overlapping spans, by its kind in brackets."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_personal_data(documents: DataFrame, tagger: SpanTagger | None, text: str = "text") -> DataFrame:
    """The documents with their personal data replaced by its kind in brackets.

    Rows, columns and texts without personal data stay as they are; NULL stays
    NULL.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tagger)

    def prepare():
        def compute(rows: pa.RecordBatch) -> list[pa.Array]:
            texts = rows.column(text).to_pylist()
            found = spans_of(sent.value, [t or "" for t in texts])
            return [pa.array([redact(t, spans) if spans else t for t, spans in zip(texts, found)], pa.string())]
        return compute

    redacted = free_name(documents, "redacted")
    changed = add_columns(documents, text, f"{redacted} string", prepare)
    return changed.withColumn(text, F.col(redacted)).select(*documents.columns)
