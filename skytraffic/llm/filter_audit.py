"""How filters of documents interact, for every order of applying them.

Which filters have been applied is a state, from none to all; each filter that
is applied next leads to another state. Every order is a path through these
states, and what a filter removes on a step depends on the state alone. So
documents are counted once per set of filters that they fail, and the steps of
all orders are read from the few links between states. The number of orders
that take a link is the number of ways to reach its start times the number of
ways to go on from its end.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINKS = "array<struct<number: int, filter: int, before: int, orders: bigint>>"


def links(filters: int) -> list[tuple[int, int, int, int]]:
    """All steps from one state to the next: number, the filter's bit, the bits of
    the filters applied before, and how many orders take the step."""
    states = range(2 ** filters)
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    found = [(state, one) for state in states for one in range(filters) if not state >> one & 1]
    for state, one in found:
        reaching[state | 1 << one] += reaching[state]
    for state, one in reversed(found):
        leaving[state] += leaving[state | 1 << one]
    return [(number, 1 << one, state, reaching[state] * leaving[state | 1 << one])
            for number, (state, one) in enumerate(found)]


def steps(names: Sequence[str]) -> list[tuple[str, int, int]]:
    """(order, step from 1, number of its link) of every order of the filters."""
    numbers = {(state, bit): number for number, bit, state, _ in links(len(names))}
    found = []
    for order in permutations(range(len(names))):
        state = 0
        for step, one in enumerate(order, 1):
            found.append(("".join(names[i] for i in order), step, numbers[state, 1 << one]))
            state |= 1 << one
    return found


def audit_filters(counts: DataFrame, names: Sequence[str], part: str = "part", failed: str = "failed",
                  n: str = "n", marked: Sequence[str] = ()) -> DataFrame:
    """What every filter does at every step of every order, within each part.

    `counts` has the number `n` of documents per part and set of failed filters;
    bit i of `failed` stands for the filter names[i]. Sets may be repeated or
    missing. `marked` names further columns of counts, such as good documents.

    Per part, order and step: `kept` and `removed`; `redundant` documents fail the
    filter but went earlier; `unique_fails` fail no other filter; `lost_<column>`
    counts the removed documents of each marked column; `shapley` is the filter's
    removals summed over all orders. The result has a row per part and step of
    each of the n! orders, so keep filters few. No parts, no rows.
    """
    spark, total = counts.sparkSession, [n, *marked]
    sets = counts.groupBy(F.col(part).alias("__part"), F.col(failed).alias("__failed")).agg(
        *(F.sum(c).alias(f"__{c}") for c in total))
    known = F.array(*(F.struct(*map(F.lit, link)) for link in links(len(names)))).cast(LINKS)
    taken = sets.select("*", F.explode(known).alias("at"))
    fails = F.col("__failed").bitwiseAND(F.col("at.filter")) != 0
    survived = F.col("__failed").bitwiseAND(F.col("at.before")) == 0

    def documents(condition: Column, column: str = n) -> Column:
        return F.sum(F.when(condition, F.col(f"__{column}")).otherwise(0)).cast("bigint")

    per_link = taken.groupBy("__part", "at").agg(
        documents(survived & ~fails).alias("kept"), documents(survived & fails).alias("removed"),
        documents(~survived & fails).alias("redundant"),
        documents(F.col("__failed") == F.col("at.filter")).alias("unique_fails"),
        *(documents(survived & fails, c).alias(f"lost_{c}") for c in marked))
    shapley = per_link.groupBy("__part", "at.filter").agg(F.sum(F.col("removed") * F.col("at.orders")).alias("shapley"))
    orders = spark.createDataFrame(steps(names), "filter_order string, step int, link int")
    found = per_link.withColumns({"filter": F.col("at.filter"), "link": F.col("at.number")}) \
        .join(shapley, ["__part", "filter"]).join(F.broadcast(orders), "link")
    return found.select(F.col("__part").alias(part), "filter_order", "step", "kept", "removed", "redundant",
                        "unique_fails", *(f"lost_{c}" for c in marked), "shapley")
