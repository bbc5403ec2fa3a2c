"""Suggested lookup countries against a plain edit distance over all names."""

import os
from collections import Counter

from skytraffic import jobs


def _distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        row, above = [i], row
        for j, b in enumerate(other, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return row[-1]


def test_nearest_country(spark, data_root):
    folder = os.path.join(data_root, "odd")
    listed = {r.country for r in jobs.conformed_geography(spark, folder).collect()} - {None}
    countries = Counter(r.country for r in spark.read.parquet(f"{folder}/airports.parquet").collect())
    want = {(c, n, *min((_distance(x.lower(), c.lower()), x) for x in listed)[::-1])
            for c, n in countries.items() if c is not None and c not in listed}
    found = jobs.country_mapping_suggestions(spark, folder).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
