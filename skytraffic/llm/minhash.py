"""Document fingerprints by one-permutation MinHash, in built-in functions.

Every shingle of words is hashed once, and the hash's leading bits choose one
of BINS bins, which keeps its smallest hash. An empty bin borrows from a filled
one that a hash of both bins' numbers selects, so that equal sets of shingles
borrow alike and every filled bin is equally likely (optimal densification).
The fingerprint keeps eight bits of each bin, at another place in each, so that
bins which borrow the same value differ. Two unrelated bins then agree by chance
once in 256 times, which the estimate of likeness takes out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
LOW_BITS = 8
BYTE = (1 << LOW_BITS) - 1
SHINGLE_WORDS = 5


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS)


def add_fingerprint(documents: DataFrame, text: str = "text", fingerprint: str = "fingerprint",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the whole text's fingerprint as an array of BINS bytes.

    Words are separated by white space; case doesn't count. A text with fewer
    words than a shingle is one shingle, and NULL counts as the empty text.
    Every row stays; a column named as `fingerprint` is replaced.
    """
    words = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+")
    rows = documents.drop(fingerprint).select(F.struct("*").alias("row"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + n) for n in range(shingle_words))))
    rows = rows.withColumn("sorted", F.sort_array(shingles)).drop("words")
    # In sorted order the first hash of each bin is its smallest.
    least = F.filter("sorted", lambda v, i: (i == 0) | (_bin(v) != _bin(F.get("sorted", i - 1))))
    rows = rows.withColumn("least", least).drop("sorted")
    rows = rows.withColumn("filled", F.map_from_arrays(F.transform("least", _bin), F.col("least")))

    def borrowed(number: Column) -> Column:
        order = F.transform("least", lambda v: F.struct(F.xxhash64(number, _bin(v)).alias("order"), v.alias("value")))
        return F.array_min(order)["value"]

    numbers = F.sequence(F.lit(-BINS // 2).cast("bigint"), F.lit(BINS // 2 - 1).cast("bigint"))
    filled = F.when(F.size("least") == BINS, F.col("least")).otherwise(
        F.transform(numbers, lambda n: F.coalesce(F.col("filled")[n], borrowed(n))))
    # The leading bits are the bin's number, so they tell nothing more.
    places = 64 - BIN_BITS - LOW_BITS
    low = F.transform(filled, lambda v, i: (F.call_function("shiftright", v, i % places).bitwiseAND(F.lit(BYTE)) - 128).cast("tinyint"))
    return rows.select("row", low.alias("low")).select("row.*", F.col("low").alias(fingerprint))


def as_text(fingerprint: Column | str) -> Column:
    """The packed fingerprint: two lower-case hex digits per bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v.cast("int") + 128), 2, "0")), ""))


def likeness(one: Column | str, other: Column | str) -> Column:
    """The estimated share of common shingles, 0 to 1; 1 for equal fingerprints."""
    same = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal)) / F.lit(BINS)
    chance = 1 / (1 << LOW_BITS)
    return F.greatest((same - chance) / (1 - chance), F.lit(0.0))
