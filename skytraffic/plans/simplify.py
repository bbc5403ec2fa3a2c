"""Tracks reduced to the fewest points that still give every position."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.geodesy import MEAN_EARTH_RADIUS_M
from skytraffic.functions.numbers import valid_position

# How far a dropped point may lie from the place that the kept ones give for it.
TOLERANCE_M = 500.0
KEPT = "array<struct<place: int, n_dropped: bigint>>"
# How many points get their next kept point together, and how many points ahead it is
# looked for at first. Long tracks are taken in smaller parts, of so many pairs of points.
BLOCK = 64
BOUNDED_PAIRS = 1 << 17
TASKS_PER_CORE = 4


def _miss_m(ts, lat, lng, first, last, between):
    """Distance of points from where straight lines in time put them."""
    share = (ts[between] - ts[first]) / (ts[last] - ts[first])
    turn = (lng[last] - lng[first] + 180) % 360 - 180
    lat_a, lat_b = np.radians(lat[first] + share * (lat[last] - lat[first])), np.radians(lat[between])
    step = np.radians(lng[first] + share * turn - lng[between])
    a = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin(step / 2) ** 2
    return 2 * MEAN_EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1)))


def _within_slopes(slope, width):
    """Whether the straight line from a point to each later one passes within `width`
    of the value of every point between them, and whether it can for points further on.
    Slopes and widths are per unit of time since the first point."""
    least, most = np.maximum.accumulate(slope - width, 1), np.minimum.accumulate(slope + width, 1)
    within = np.ones(slope.shape, bool)
    within[:, 1:] = (slope[:, 1:] >= least[:, :-1]) & (slope[:, 1:] <= most[:, :-1])
    return within, least[:, -1] <= most[:, -1]


def _widths(lat, tolerance_m, surely):
    """How far a line may pass from each point in latitude and in longitude: as far as
    the tolerance can allow, or only as far as it surely allows."""
    half = np.sin(tolerance_m / MEAN_EARTH_RADIUS_M / 2) / (np.sqrt(2) if surely else 1)
    angle, own = 2 * np.arcsin(half), np.abs(np.radians(lat))
    # The line passes at most this angle from the point's own latitude.
    other = np.maximum(own - angle, 0) if surely else np.minimum(own + angle, np.pi / 2)
    share = half / np.sqrt(np.maximum(np.cos(own) * np.cos(other), 1e-30))
    rounding = -1e-7 if surely else 1e-7
    return np.degrees(angle) + rounding, np.degrees(2 * np.arcsin(np.minimum(share, 1))) + rounding


def _follow(ts, lat, lng, firsts, possible, sure):
    """Which of the points after each of `firsts` can be the next kept one, by latitude
    and longitude alone: all that keep the tolerance and some more, and those that
    surely keep it. Both end where no further point can follow."""
    ahead = BLOCK
    while True:
        later = firsts[:, None] + np.arange(1, ahead + 1)
        exists = later < len(ts)
        later = np.minimum(later, len(ts) - 1)
        gone = ts[later] - ts[firsts, None]
        turn, widest = lng[later] - lng[firsts, None], possible[1][later]
        if np.abs(turn).max() + widest.max() > 179:
            turn = (turn + 180) % 360 - 180
            # Near the opposite meridian both ways round count, so longitude rules out nothing there.
            widest = np.where(np.abs(turn) < 180 - widest, widest, np.inf)
        north, east = (lat[later] - lat[firsts, None]) / gone, turn / gone
        (by_lat, more_lat), (by_lng, more_lng) = _within_slopes(north, possible[0] / gone), _within_slopes(east, widest / gone)
        if ahead >= len(ts) - firsts[0] - 1 or not (more_lat & more_lng & exists[:, -1]).any():
            certain = _within_slopes(north, sure[0] / gone)[0] & _within_slopes(east, sure[1][later] / gone)[0]
            return by_lat & by_lng & exists, certain
        ahead *= 2


def fewest_points(ts: np.ndarray, lat: np.ndarray, lng: np.ndarray, tolerance_m: float = TOLERANCE_M) -> list[int]:
    """Places of the kept points of a track that is ordered by time.

    From the end of the track back, each point gets the next kept point with the
    fewest points after it, the earliest of equals. Points are tried in that order,
    and only those that simple bounds allow.
    """
    count = len(ts)
    after, follows = [0] * count, [0] * count
    possible, sure = (_widths(lat, tolerance_m, surely) for surely in (False, True))
    rows = max(1, min(BLOCK, BOUNDED_PAIRS // max(count, 1)))
    for end in range(count - 1, 0, -rows):
        firsts = np.arange(max(end - rows, 0), end)
        allowed, certain = _follow(ts, lat, lng, firsts, possible, sure)
        for first, row, surely in zip(firsts[::-1].tolist(), allowed[::-1], certain[::-1]):
            for choice in sorted((row.nonzero()[0] + (first + 1)).tolist(), key=after.__getitem__):
                if surely[choice - first - 1] or _miss_m(ts, lat, lng, first, choice, slice(first + 1, choice)).max() <= tolerance_m:
                    break
            follows[first], after[first] = choice, after[choice] + 1
    kept = [0] if count else []
    while kept and kept[-1] < count - 1:
        kept.append(follows[kept[-1]])
    return kept


def _kept_points(ts: pd.Series, lat: pd.Series, lng: pd.Series) -> pd.Series:
    found = []
    for times, *places in zip(ts, lat, lng):
        kept = fewest_points(*(np.asarray(values, float) for values in (times - times[:1].sum(), *places)))
        found.append([{"place": place, "n_dropped": after - place - 1} for place, after in zip(kept, kept[1:] + [kept[-1] + 1])]
                     if kept else [])
    return pd.Series(found)


def simplified_tracks(latest: DataFrame) -> DataFrame:
    """The kept points of every flight's track, with the points dropped after each.

    Points without a time or a real position are left out, and of points with the
    same time the first stored one counts. Tracks are small but take long, so they
    are dealt to a number of tasks that doesn't depend on their size in bytes.
    """
    numbered = F.transform("trail", lambda point, i: F.struct(point["ts"].alias("ts"), i.alias("i"), point["lat"].alias("lat"),
                                                              point["lng"].alias("lng"), point["alt"].alias("alt")))
    rows = latest.select("flight_id", F.filter(
        numbered, lambda point: point["ts"].isNotNull() & valid_position(point["lat"], point["lng"])).alias("placed"))
    rows = rows.where(F.size("placed") > 0).select("flight_id", F.array_sort("placed").alias("sorted"))
    # Dealt once sorted: otherwise Spark puts the sorting into the next step, which would sort again for every point.
    # A filter on the result of that step would move to before the dealing, and sort as often.
    rows = rows.repartition(TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism, "flight_id")
    first = F.filter("sorted", lambda point, i: (i == 0) | (point["ts"] != F.get("sorted", i - 1)["ts"]))
    rows = rows.select("flight_id", first.alias("points"))
    kept = F.pandas_udf(_kept_points, KEPT)(
        F.transform("points", lambda p: F.unix_micros(p["ts"])), F.col("points.lat"), F.col("points.lng"))
    rows = rows.select("flight_id", "points", F.explode(kept).alias("kept"))
    point = F.get("points", F.col("kept.place"))
    return rows.select("flight_id", point["ts"].alias("ts"), point["lat"].alias("lat"), point["lng"].alias("lng"),
                       point["alt"].alias("alt"), "kept.n_dropped")
