"""Language, near duplicates, benchmark passages and personal data in documents."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from skytraffic.llm import contamination, language, pii, simhash
from skytraffic.llm.tagger import WIDTH, SpanTagger

from .conftest import invented_text

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_languages_of_unseen_texts(spark, documents, no_documents):
    rows = [(invented_text(i, 60, name), name) for i in range(120) for name in ("en", "de")]
    learned = spark.createDataFrame(rows[:160], "text string, lang string")
    unseen = spark.createDataFrame(rows[160:], "text string, lang string")
    model = language.fit_languages(learned)
    found = language.add_language(unseen, model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = language.add_language(documents, model).collect()
    assert len(odd) == documents.count() and all(0 <= r.lang_score <= 1 for r in odd)
    for row in odd:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    nothing = language.fit_languages(no_documents)
    assert {r.lang_pred for r in language.add_language(documents, nothing).collect()} == {"und"}
    assert language.add_language(no_documents, model).collect() == []


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark, documents, no_documents):
    base = invented_text(7, 400).split()
    near = [(100 + i, " ".join(base[:i * 9] + ["changed"] + base[i * 9 + 1:])) for i in range(30)]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id bigint, text string"))
    found = simhash.near_duplicate_groups(rows).collect()
    prints = {r.simhash % 2 ** 64 for r in found}
    assert Counter(r.simhash % 2 ** 64 for r in found) == Counter(_fingerprint(r.text) for r in rows.collect())
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    ids = {}
    for r in found:
        ids.setdefault(group[r.simhash % 2 ** 64], []).append(r.doc_id)
    for r in found:
        own = [i for i in ids[group[r.simhash % 2 ** 64]] if i is not None]
        assert r.component_id == min(own, default=None)
    assert simhash.drop_near_duplicates(rows).count() == len(ids)
    assert simhash.near_duplicate_groups(no_documents).collect() == []


def test_close_pairs_are_complete():
    draw = np.random.default_rng(0)
    prints = np.unique(np.concatenate([draw.integers(0, 2 ** 63, 50, np.uint64) ^ (np.uint64(1) << np.uint64(k))
                                       for k in range(5)] + [np.arange(40, dtype=np.uint64)]))
    nodes = np.sort(draw.integers(0, 2, len(prints)))
    got = {(int(a), int(b)) for left, right in simhash.close_pairs(nodes, prints, 2) for a, b in zip(left, right)}
    assert got == {(a, b) for b in range(len(prints)) for a in range(b)
                   if nodes[a] == nodes[b] and int(prints[a] ^ prints[b]).bit_count() <= 2}


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_benchmark_passages_match_brute_force(spark, documents, no_documents, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    texts = [invented_text(50 + i, 30) for i in range(4)] + ["just three words", "", None, "!!", invented_text(50, 30)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    rows = documents.select("doc_id", "text").union(spark.createDataFrame([
        (200, "before " + texts[0].upper() + ", after"), (201, invented_text(9, 900) + " " + " ".join(texts[1].split()[5:20])),
        (202, " ".join(texts[2].split()[:12])), (203, "It has JUST-three words."), (204, texts[3] + " " + texts[3])],
        "doc_id bigint, text string"))
    windows = {}
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        for at in range(max(len(words) - 12, min(1, len(words)))):
            windows.setdefault(tuple(words[at:at + 13]), set()).add(str(number))
    for row in contamination.find_contamination(rows, items).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at:at + size])):
                    found |= own
                    hit |= set(range(at, at + size))
        assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(words), len(hit), found)
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
        if row.doc_id == 201:
            assert [(m.length, m.document_word, m.item_word) for m in row.matches] == [(15, 900, 5)]
    assert contamination.find_contamination(no_documents, items).collect() == []
    assert not contamination.find_contamination(rows, items.limit(0)).where("contaminated").count()


# The addresses and numbers below are made up for the tests.
@pytest.mark.parametrize("text, want", [
    ("ask a.b+c@mail.example.com, or x@y", [("email", 4, 26)]),
    ("a@b.c%d@e.f", [("email", 0, 5), ("email", 5, 11)]),
    ("at 10.0.0.255 not 10.0.0.256 or 1.2.3", [("ip", 3, 13)]),
    ("4111 1111 1111 1111 but 4111 1111 1111 1112", [("card", 0, 19)]),
    ("card 4111-1111-1111-1111.", [("card", 5, 24)]),
    ("call +1 (269) 555-3296 now, not +12", [("phone", 5, 22)]),
    ("9" * 20_000 + "@", []), ("a" * 200_000, []), ("", [])])
def test_fixed_formats(text, want):
    assert pii.fixed_spans(text)[0] == want


def test_tagger_learns_spans_and_finds_variants(spark, documents, no_documents):
    rows = []
    for i in range(200):
        number = f"+1 ({200 + i}) 555-{1000 + 7 * i}"
        rows.append((i, f"{invented_text(i, 20)} {[number, f'user{i}.x@mail{i}.example.com', str(i * 37)][i % 3]} {invented_text(i + 500, 20)}"))
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string")
    tagger = pii.fit_tagger(labelled)
    text = f"{invented_text(900, 15)} (269) 555-3296 {invented_text(901, 15)}"
    at = text.index("(269)")
    assert [("phone", at, at + 14)] == pii.learned_spans(tagger, [text], [[]])[0]
    found = pii.redact_personal_data(labelled.union(documents.select("doc_id", "text")), tagger).collect()
    assert all("@mail" not in (r.text or "") and "555-" not in (r.text or "") for r in found)
    clean = {(r.doc_id, r.text) for r in documents.collect()}
    assert clean <= {(r.doc_id, r.text) for r in found}  # texts without personal data stay
    assert pii.fit_tagger(no_documents) is None
    assert pii.find_personal_data(no_documents, None).collect() == []
    assert not pii.find_personal_data(documents, None).where(F.size("pii") > 0).count()


def test_variants_are_listed_and_redacted_but_ordinary_numbers_stay(spark):
    rows = []
    for i in range(200):
        known = [f"+1 ({200 + i}) 555-{1000 + 7 * i}", f"user{i}.x@mail{i}.example.com"][i % 2]
        rows.append((i, f"{invented_text(i, 20)} {known} {invented_text(i + 500, 20)}"))
    variants = {1000: ("phone", "(269) 555-3296"), 1001: ("phone", "(415) 555-0132"), 1002: ("email", "user12@intranet")}
    ordinary = ["on 2026-05-04", "for 1,250,000.00", "order 20481377", "from 1990-1995", "12 of 345", "4111 1111 1111 1112", "10.0.0.256"]
    texts = {i: f"{invented_text(i, 15)} {value} {invented_text(i + 50, 15)}" for i, (_, value) in variants.items()}
    texts |= {2000 + i: f"{invented_text(i, 15)} {value} {invented_text(i + 50, 15)}" for i, value in enumerate(ordinary)}
    tagger = pii.fit_tagger(spark.createDataFrame(rows, "doc_id bigint, text string"))
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end], s.learned) for s in r.pii]
             for r in pii.find_personal_data(documents, tagger).collect()}
    assert found == {i: [(*variants[i], True)] if i in variants else [] for i in texts}
    redacted = {r.doc_id: r.text for r in pii.redact_personal_data(documents, tagger).collect()}
    assert redacted == {i: t.replace(variants[i][1], f"[{variants[i][0]}]") if i in variants else t for i, t in texts.items()}


def test_recall_of_each_form_and_false_finds(spark):
    """At least nine of ten variants of each form are found, and no ordinary number."""
    rows = [(i, f"{invented_text(i, 30)} {[f'+1 ({200 + i}) 555-{1000 + i}', f'u{i}.x@mail{i}.example.com', f'10.0.{i}.1'][i % 3]} "
                f"{invented_text(i + 500, 30)}") for i in range(60)]
    forms = ["(269) 555-3296", "269-555-3296", "269.555.3296", "269 555 3296", "2695553296", "020 7946 0958", "user12@host",
             "a.very.long.name.of.someone.in.a.large.office.with.many.departments@intranet"]
    ordinary = ["2026-05-04", "04.05.2026", "1,250,000.00", "20481377", "1990-1995", "12 345 678", "978-3-16-148410-0",
                "1714780800", "3.14159", "12:30:45", "4111 1111 1111 1112", "10.0.0.256", "12.4.3"]
    placed = [(value, i, invented_text(900 + i, 40, ["en", "de"][i % 2]), invented_text(i, 20)) for value in forms + ordinary for i in range(40)]
    documents = spark.createDataFrame([(v, f"{before} {v} {after}") for v, _, before, after in placed], "value string, text string")
    tagger = pii.fit_tagger(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = Counter()
    for r in pii.find_personal_data(documents, tagger).collect():
        found[r.value] += any(r.text[s.start:s.end] == r.value for s in r.pii) if r.value in forms else bool(r.pii)
    assert all(found[form] >= 36 for form in forms), found
    assert sum(found[number] for number in ordinary) <= 5, found


def test_gradients_match_differences():
    tagger, tags = SpanTagger(pii.KINDS, seed=1), np.zeros((1, WIDTH), np.int64)
    tags[0, 5:9] = [7, 8, 8, 8]
    from skytraffic.llm.tagger import classes
    codes = classes(["call +123 now"])
    slope = tagger.gradients(codes, tags)[1]
    for name, place in (("tag", (3, 7)), ("state", (1, 2, 5)), ("input", (0, ord("+"), 9)), ("move", (0, 7)), ("bias", (8,))):
        weights, values = tagger.weights[name], []
        for step in (1e-5, -2e-5):
            weights[place] += step
            values.append(tagger.gradients(codes, tags)[0])
        weights[place] += 1e-5
        assert (values[0] - values[1]) / 2e-5 == pytest.approx(slope[name][place], abs=1e-4)
