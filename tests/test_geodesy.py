"""Route distance: closed-form and published WGS-84 values, invalid input,
and agreement of the two solvers on random pairs."""

import numpy as np
import pytest

from skytraffic.functions.geodesy import (add_geodesic_distance, geodesic_distance_numpy,
                                          geodesic_numpy, vincenty_numpy)
from skytraffic.plans.reference import load_airports
from skytraffic.sources import schemas

CASES = [
    ((10, 20, 10, 20), 0.0),
    ((0, 0, 0, 1), 111319.491),
    ((0, 179.5, 0, -179.5), 111319.491),
    ((0, 0, 0, 90), 10018754.171),
    ((0, 0, 90, 0), 10001965.729),
    ((0, 0, 0, 180), 20003931.459),
    ((-30, 0, 29.9, 179.8), 19989832.828),
]


@pytest.mark.parametrize("points,metres", CASES)
def test_known_distances_numpy(points, metres):
    assert geodesic_numpy(*[[v] for v in points])[0] == pytest.approx(metres, abs=1e-3)


def test_known_distances_spark(spark):
    df = spark.createDataFrame([tuple(float(v) for v in p) for p, _ in CASES],
                               "a double, b double, c double, d double")
    got = [r.s for r in add_geodesic_distance(df, "a", "b", "c", "d", out="s").orderBy(
        "a", "b", "c", "d").collect()]
    want = [m for _, m in sorted(CASES, key=lambda c: c[0])]
    assert got == pytest.approx(want, abs=1e-3)


def test_invalid_coordinates_give_null(spark):
    raw = spark.createDataFrame(
        [("A", "AAA", None, "91", "0", "X", "0"), ("B", "BBB", None, "NaN", "0", "X", "0"),
         ("C", "CCC", None, "x", "0", "X", "0"), ("D", "DDD", None, "", "0", "X", "0"),
         ("E", "EEE", None, None, "0", "X", "0"), ("F", "FFF", None, "1.5", "200", "X", None)],
        schemas.AIRPORTS_RAW)
    typed = load_airports(raw).collect()
    assert [r.lat for r in typed[:5]] == [None] * 5
    assert typed[5].lat == 1.5 and typed[5].lon is None and typed[5].alt is None


def test_solvers_agree_on_random_pairs():
    rng = np.random.default_rng(7)
    lat1, lat2 = rng.uniform(-89, 89, 2000), rng.uniform(-89, 89, 2000)
    lon1, lon2 = rng.uniform(-180, 180, 2000), rng.uniform(-180, 180, 2000)
    vincenty, converged = vincenty_numpy(lat1, lon1, lat2, lon2)
    bisect = geodesic_distance_numpy(lat1, lon1, lat2, lon2)
    ok = converged & (np.abs(lat1 - lat2) > 1e-6)
    assert ok.mean() > 0.99
    assert np.max(np.abs(vincenty[ok] - bisect[ok])) < 1e-3


def test_distance_is_symmetric():
    rng = np.random.default_rng(11)
    a = rng.uniform(-80, 80, (4, 500))
    a[1] *= 2
    a[3] *= 2
    there = geodesic_numpy(a[0], a[1], a[2], a[3])
    back = geodesic_numpy(a[2], a[3], a[0], a[1])
    assert np.max(np.abs(there - back)) < 1e-6
