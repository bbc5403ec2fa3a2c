"""The active-flight snapshot: one current row per flight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytraffic.operators.latest import earliest_per_key, latest_per_key

# A flight's current row is its latest report; ingestion time and poll id
# break ties between reports of the same instant (rows tied on all three are
# copies of one another).
CURRENT_ORDER = ("reported_at", "ingested_at", "poll_id")


def active_flights(positions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per flight_id: its row with the greatest reported_at, then
    ingested_at, then poll_id.

    ``columns`` narrows the result to the columns a caller needs; the choice of
    row does not depend on it, so narrowing first shuffles less data.
    """
    if columns is not None:
        keep = ["flight_id"] + [c for c in columns if c != "flight_id"]
        keep += [c for c in CURRENT_ORDER if c not in keep]
        latest = latest_per_key(positions.select(*keep), ["flight_id"], CURRENT_ORDER)
        return latest.select("flight_id", *[c for c in columns if c != "flight_id"])
    return latest_per_key(positions, ["flight_id"], CURRENT_ORDER)


def observations(positions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (flight_id, poll_id): the first delivery (smallest ingested_at).

    Later redeliveries and exact copies of the same observation collapse.
    """
    if columns is not None:
        keep = ["flight_id", "poll_id", "ingested_at"]
        keep += [c for c in columns if c not in keep]
        return earliest_per_key(positions.select(*keep), ["flight_id", "poll_id"], ["ingested_at"])
    return earliest_per_key(positions, ["flight_id", "poll_id"], ["ingested_at"])
