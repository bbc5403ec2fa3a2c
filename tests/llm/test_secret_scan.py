"""Secrets in texts, against direct matching and with planted keys. All keys
and passwords here are made up for the tests."""

import hashlib
import os
import random
import re
import string
from collections import Counter

import pytest

from skytraffic.llm import secret_scan
from skytraffic.llm.queries import secrets

from .conftest import invented_text

RANDOM = string.ascii_letters + string.digits
# Names of code that stand where a secret could stand, made of common parts.
PARTS = "Access Token Session Provider Factory Manager Handler Config Client Request".split()
_DRAW = random.Random(1)
HARMLESS = [_DRAW.choice(["", "_", "/"]).join(_DRAW.sample(PARTS, 4)) + str(i % 10) for i in range(100)] + """
 python3_packages_session_config internationalization session-provider-config-factory-3 2026-05-04-nightly-build-17
 2026/05/04/session/archive""".split()


def direct(text):
    """Spans of the fixed formats, one pattern after the other."""
    name = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token", "apikey", "api_key"))
    found = [(m.start(), 0, m.end()) for m in re.finditer(rf"""({name.replace("[__]", "_")})["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text)
             if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(secret_scan.KINDS[kind], start, end) for start, kind, end in sorted(found)]


@pytest.mark.parametrize("text", [
    "", "password=short", "PassWord : 'longenough", "api_key=abcdefgh.token=12345678", "toKen = 12345678", "tokentoken==abcdefgh1",
    "AKIA" + "A" * 11, "AKIA" + "A" * 12, "AKIAKIAA" + "B" * 9, "f" * 31, "f" * 32 + "g" + "0" * 33, 'secret":"' + "ab" * 20, "a" * 100_000,
    "token " * 20_000, "apikey: AKIA" + "1" * 12 + ", api_key" + " " * 5000 + "=x"])
def test_fixed_formats(text):
    assert [s[:3] for s in secret_scan.fixed_spans(text)] == direct(text)


def test_random_keys_are_novel_and_names_are_not(spark):
    draw = random.Random(3)
    contexts = ["Authorization: Bearer {}", "the private key is {} until", "credential {}, valid", "use access key <{}> here"]
    known = ["token {} of the client", "a secret {} inside", "authorization by {} only"]
    rows, keys = [], {}
    for i in range(400):
        key = "".join(draw.choice(RANDOM) for _ in range(draw.choice([20, 32, 43])))
        keys[i] = key
        rows.append((i, f"{invented_text(i, 30)} {contexts[i % 4].format(key)} {invented_text(i + 1000, 30)}"))
    rows += [(1000 + i, f"{invented_text(i, 30)} {known[i % 3].format(HARMLESS[i % len(HARMLESS)])} {invented_text(i, 9)}") for i in range(210)]
    rows += [(2000 + i, f"{invented_text(i, 30)} {keys[i]} {invented_text(i, 30)}") for i in range(50)]  # nothing sensitive near
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    parts = secret_scan.fit_parts(documents)
    assert "Session" in parts and not set(parts) & set(keys.values())
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.secrets] for r in secret_scan.find_secrets(documents, parts).collect()}
    assert sum(found[i] == [key] for i, key in keys.items()) >= 0.97 * len(keys)
    assert not [v for i, v in found.items() if i >= 1000 and v]


def test_lines_of_a_key_and_repeats():
    draw, novelty = random.Random(4), secret_scan.Novelty([])
    lines = ["".join(draw.choice(RANDOM + "+/") for _ in range(64)) for _ in range(20)]
    text = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----\nbearer " + lines[0]
    assert [text[s[1]:s[2]] for s in secret_scan.spans_of(novelty, text)] == [*lines, lines[0]]


def test_odd_documents(spark, documents, no_documents):
    assert secret_scan.fit_parts(no_documents) == []
    found = secret_scan.find_secrets(documents, [], spans="token_ids")
    assert Counter(found.select("doc_id", "text").collect()) == Counter(documents.select("doc_id", "text").collect())
    assert all([tuple(s)[:3] for s in r.token_ids] == direct(r.text or "") for r in found.collect())
    assert secret_scan.find_secrets(no_documents, []).collect() == []


def test_secrets_of_documents(spark, data_root):
    folder, want = os.path.join(data_root, "odd"), []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        spans = direct(r.text or "")
        counts = Counter(s[0] for s in spans)
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        want.append((r.doc_id, *(counts[k] for k in secret_scan.KINDS[:3]), hashlib.sha256(listed.encode()).hexdigest()))
    found = secrets(spark, folder).collect()
    assert sorted(tuple(r[:4]) + (r.base_sha256,) for r in found) == sorted(want) and any(r.n_hex for r in found)
