"""Fingerprints, license notices, dated URL lists and web archives."""

import datetime as dt
import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from skytraffic.llm import licenses, minhash, url_lists, warc

from .conftest import invented_text


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_common_shingles(spark, documents, no_documents):
    base = invented_text(1, 600).split()
    rows = [(i, " ".join(base), " ".join(base[:600 - 30 * i] + invented_text(i + 2, 30 * i).split())) for i in range(20)]
    pairs = spark.createDataFrame(rows, "id int, one string, other string")
    pairs = minhash.add_fingerprint(minhash.add_fingerprint(pairs, "one", "a"), "other", "b")
    errors = []
    for row in pairs.withColumn("like", minhash.likeness("a", "b")).collect():
        one, other = _shingles(row.one), _shingles(row.other)
        errors.append(row.like - len(one & other) / len(one | other))
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors)) / len(errors) < 0.05
    found = minhash.add_fingerprint(documents, fingerprint="token_ids").collect()
    assert len(found) == documents.count() and {len(r.token_ids) for r in found} == {minhash.BINS}
    by_text = {}
    for row in found:
        assert by_text.setdefault(row.text or "", row.token_ids) == row.token_ids
    assert minhash.add_fingerprint(no_documents).collect() == []


def test_short_texts_have_their_own_fingerprints(spark):
    titles = spark.range(3000).select(F.concat(F.lit("Invented title "), "id").alias("text"))
    found = minhash.add_fingerprint(titles)
    assert found.select("fingerprint").distinct().count() == 3000
    pairs = found.join(found.select(F.regexp_extract("text", r"\d+", 0).cast("int").alias("n"), F.col("fingerprint").alias("other")),
                       F.regexp_extract("text", r"\d+", 0).cast("int") == F.col("n") + 1)
    assert pairs.agg(F.avg(minhash.likeness("fingerprint", "other"))).first()[0] < 0.02


@pytest.mark.parametrize("text, phrases, notices", [
    ("under the MIT License\u2028", [], []), ("MIT License\u0085", [], []), ("MIT License\n", [(0, "mit")], ["mit"]),
    ("Released under the MIT License.", [(3, "mit")], ["mit"]),
    ("Licensed under the Apache License, Version 2.0 (the License)", [(3, "apache")], ["apache"]),
    ("GNU  General-Public\nLicense; gnu general public license v3 or later", [(0, "gpl"), (4, "gpl")], ["gpl", "gpl"]),
    ("SPDX-License-Identifier: LGPL-2.1", [], ["lgpl"]),
    ("text CC BY-NC 4.0 here", [(1, "cc-by")], ["cc-by-nc"]),
    ("a license to learn; summit licenses", [], []), (None, [], []), ("...", [], [])])
def test_notices(spark, text, phrases, notices):
    row, = licenses.find_licenses(spark.createDataFrame([(text,)], "text string")).collect()
    assert [tuple(p) for p in row.phrases] == phrases
    assert [n.label for n in row.notices] == notices


def test_license_texts_and_short_forms(spark):
    notices = [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated", "mit"),
        ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", "mit"),
        ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided", "bsd"),
        ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse", "bsd"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as", "gpl"),
        ("you may not use this file except in compliance with the License.", "apache"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
        ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable", "zlib"),
        ("under GPLv3 here", "gpl"), ("is LGPLv2.1 code", "lgpl"), ("AGPLv3+", "agpl"), ("Code: Apache 2.0", "apache"),
        ("released under the Apache 2.0 license", "apache"), ("a copy of all permission slips is hereby granted", None)]
    rows = spark.createDataFrame([(text,) for text, _ in notices], "text string").coalesce(1)
    found = {r.text: {n.label for n in r.notices} for r in licenses.find_licenses(rows).collect()}
    assert found == {text: {label} - {None} for text, label in notices}


def test_license_rules_and_odd_documents(documents, no_documents):
    assert sum(map(len, licenses.rules_by_first_word().values())) > 300
    found = licenses.find_licenses(documents).collect()
    assert len(found) == documents.count() and not any(r.notices for r in found)
    assert licenses.find_licenses(no_documents).collect() == []


def _day(month, day):
    return dt.datetime(2025, month, day)


def test_captures_meet_the_entries_of_their_time(spark):
    entries = spark.createDataFrame([
        ("example.com", "spam", _day(1, 10), True), ("example.com", "spam", _day(3, 5), False),
        ("example.com", "spam", _day(6, 1), True), ("bad.example.com", "malware", _day(2, 1), True),
        ("example.com", "spam", _day(6, 1), True), (None, "spam", _day(1, 1), True), ("x.org", "spam", None, True)],
        "domain string, category string, changed_at timestamp, active boolean")
    captures = spark.createDataFrame([
        (1, "http://www.example.com/a", _day(1, 9)), (2, "https://u:p@WWW.Example.com.:80/", _day(1, 10)),
        (3, "//example.com", _day(3, 4)), (4, "http://example.com", _day(3, 5)), (5, "http://bad.example.com/?", _day(3, 20)),
        (6, "http://notexample.com", _day(7, 1)), (7, "http://example.com", _day(12, 31)), (7, "http://example.com", _day(12, 31)),
        (8, None, _day(7, 1)), (9, "http://example.com", None), (10, "", _day(7, 1))],
        "id int, url string, fetched_at timestamp")
    intervals = url_lists.validity_intervals(entries)
    found = sorted((r.id, r.listed_domain, tuple(r.categories)) for r in url_lists.judge_captures(captures, intervals).collect())
    spam = ("example.com", ("spam",))
    assert found == sorted([(1, None, ()), (2, *spam), (3, *spam), (4, None, ()), (5, "bad.example.com", ("malware",)),
                            (6, None, ()), (7, *spam), (7, *spam), (8, None, ()), (9, None, ()), (10, None, ())],
                           key=lambda r: r[0])
    assert url_lists.judge_captures(captures.limit(0), intervals).collect() == []
    assert url_lists.judge_captures(captures, intervals.limit(0)).where(F.size("categories") > 0).count() == 0


@pytest.mark.parametrize("url, host", [("http://[2001:db8::1]:80/a", "[2001:db8::1]"), ("https://A.b:1/", "a.b"), ("x", "")])
def test_hosts(spark, url, host):
    assert spark.range(1).select(url_lists.host_of(F.lit(url))).first()[0] == host


def test_archives_round_trip_in_chunks(spark):
    copy, large = "<p>é</p>" * 200, "x" * 5000
    rows = [(1, "http://a/ b\n", copy), (2, "http://b", copy), (3, "http://c", "short"), (4, "http://d", "short"),
            (5, None, None), (-5, "http://n", "negative"), (6, "http://e", large), (None, "http://f", copy), (2, "http://b", copy), (2, "http://b", large),
            (7, "http://g", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = warc.write_archives(warc.with_revisits(pages), folder, "2025-01-01T00:00:00Z", 700)
    chunks = warc.read_archives(spark, paths, 700).collect()
    found = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0) for r in chunks if r.last)
    last = {copy: 2, large: 6}
    assert found == sorted((i or 0, len((t or "").encode()), hashlib.sha1((t or "").encode()).hexdigest(),
                            *(("revisit", last[t]) if t in last and last[t] != i else ("response", 0))) for i, _, t in rows)
    assert b"".join(r.data for r in sorted(chunks, key=lambda r: r.chunk) if r.page_id == 6) == large.encode()
    assert max(len(r.data) for r in chunks) == 700
    none = warc.write_archives(warc.with_revisits(pages.limit(0)), folder + "/none", "2025-01-01T00:00:00Z")
    assert warc.read_archives(spark, none).collect() == []
