"""Filter interactions against applying the filters in every order."""

import os
import random
import re
from itertools import permutations

import pytest

from skytraffic.llm import filter_audit
from skytraffic.llm.queries import filter_interactions


def audit(rows, names):
    """rows: (part, names of the failed filters, good, toxic) of each document."""
    found = []
    for part in {r[0] for r in rows}:
        own = [r[1:] for r in rows if r[0] == part]
        lines, removals = [], dict.fromkeys(names, 0)
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                removals[name] += len(removed)
                lines.append((part, "".join(order), step, len(left), len(removed), sum(name in r[0] for r in own) - len(removed),
                              sum(r[0] == {name} for r in own), sum(r[1] for r in removed), sum(r[2] for r in removed)))
        found += [(*line, removals[line[1][line[2] - 1]]) for line in lines]
    return sorted(found)


@pytest.mark.parametrize("names", ["AB", "WXYZ"])
def test_audit_matches_every_order(spark, names):
    draw = random.Random(5)
    rows = [(draw.choice(["", "web"]), {n for n in names if draw.random() < 0.4}, draw.randint(0, 1), draw.randint(0, 1)) for _ in range(60)]
    counts = spark.createDataFrame([(p, sum(1 << names.index(n) for n in f), 1, g, t) for p, f, g, t in rows],
                                   "part string, failed int, n bigint, good bigint, toxic bigint")
    found = filter_audit.audit_filters(counts, names, marked=["good", "toxic"])
    assert sorted(map(tuple, found.collect())) == audit(rows, names)
    assert filter_audit.audit_filters(counts.limit(0), names).collect() == []


def test_filters_of_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    labels = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    documents = [(r.doc_id, r.source or "", r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    least, rows = {}, []
    for number, _, text in documents:
        least[text] = min(least.get(text, number), number)
    for number, part, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search("[#$%&*|]", text), "E": least[text] < number}
        rows.append((part, {n for n, failed in fails.items() if failed}, *labels.get(number, (False, False))))
    assert {n for r in rows for n in r[1]} == set("ABCDE")
    assert sorted(map(tuple, filter_interactions(spark, folder).collect())) == audit(rows, "ABCDE")
