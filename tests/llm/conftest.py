"""Small tables with odd rows for the corpus operators."""

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, token_ids string"
# Invented words, so that texts differ in their letters and shingles.
WORDS = {"en": "the of and to with that onion water thing which other there would".split(),
         "de": "der und nicht eine über größe zwischen auch schön werden haben durch".split()}


def invented_text(seed: int, words: int, language: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[language]) + draw.choice(["", "", "s", "er", "ing"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Texts that are NULL, empty, blank, very long, repeated or in odd
    characters, repeated and missing ids, and a column named like an output."""
    plain = [(i, invented_text(i, 40 + i, "en" if i % 2 else "de")) for i in range(12)]
    odd = [(20, None), (21, ""), (22, " \n\t "), (23, "a" * 50_000), (24, invented_text(3, 30_000)), (25, "日本 🙂 é́İK"),
           (26, "x"), (27, "1234 !!"), (3, plain[3][1]), (3, plain[3][1]), (4, "another text under a known id"),
           (None, plain[5][1]), (None, None), (28, "<|endoftext|> mid <|endoftext|>")]
    return [(i, t, None if t is None or i == 5 else "en", "s", None if t is None else len(t), "mine") for i, t in plain + odd]


@pytest.fixture(scope="session")
def documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
