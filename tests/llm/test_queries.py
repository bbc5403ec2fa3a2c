"""The registered columns of whole tables, against direct versions in plain
Python, and operators on tables whose columns have names like their own."""

import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytraffic.llm import bpe, contamination, language, licenses, minhash, pii, queries, secret_scan, simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def _same(found, want):
    assert Counter(map(tuple, found.collect())) == Counter(want)


def _luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def test_personal_data(spark, folder, texts):
    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    want = []
    for number, text in texts:
        spans = [(kind, m.start(), m.end()) for kind, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m[0])]
        counts, listed = Counter(s[0] for s in spans), ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        want.append((number, *(counts[k] for k, _, _ in kinds), hashlib.sha256(listed.encode()).hexdigest()))
    _same(queries.personal_data(spark, folder).drop("spans"), want)


def test_license_phrases(spark, folder, texts):
    want = []
    for number, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + phrase.count(" ") + 1] == phrase.split()]
        starts = [at for at, _ in places]
        want.append((number, len(words), len(places), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in places}))))
    _same(queries.license_notices(spark, folder).drop("labels", "score"), want)


def test_archived_pages(spark, folder):
    rows = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    greatest = {}
    for number, payload in rows:
        if len(payload) >= 1000:
            greatest[payload] = max(greatest.get(payload, number), number)
    want = []
    for number, payload in rows:
        first = greatest.get(payload, number)
        want.append((number, len(payload), hashlib.sha1(payload).hexdigest(), *(("response", None) if first == number else ("revisit", first))))
    _same(queries.archived_pages(spark, folder), want)


def test_columns_with_clashing_names_stay(spark, documents):
    names = ["row", "words", "least", "plain", "hash", "_hash", "id", "redacted", "hit_before", "hit_words", "_redacted"]
    rows = documents.where("doc_id < 12").withColumns({name: F.lit(name) for name in names})
    items = spark.createDataFrame([(1, "nothing like these words")], "item_id int, text string")
    for found in (minhash.add_fingerprint(rows), licenses.find_licenses(rows), simhash.drop_near_duplicates(rows),
                  pii.redact_personal_data(rows, None), pii.find_personal_data(rows, None), contamination.find_contamination(rows, items),
                  secret_scan.find_secrets(rows, []), language.add_language(rows, language.fit_languages(rows)), bpe.encode_texts(rows)):
        assert found.select(*names).distinct().collect() == [tuple(names)]
