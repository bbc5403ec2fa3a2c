"""Language identification with string kernels.

Two texts are alike if they share many character sequences: the kernel counts
the n-grams (of one to four UTF-8 bytes) present in both, over the geometric
mean of how many each has. A text is compared with a few landmark texts of
each language; kernel ridge regression in the space those landmarks span
(Nyström's method) learns one scorer per language against the rest. Kernel and
weights fold into one matrix over the landmarks' n-grams, so texts are scored
by multiplying batches of presence vectors with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.llm.batches import add_columns, texts_of

LONGEST_GRAM = 4
SLOT_BITS = 18
# The bounds of what the driver learns from: texts and landmarks per language.
SAMPLE_PER_LANGUAGE = 250
LANDMARKS_PER_LANGUAGE = 50
RIDGE = 0.1
UNDETERMINED = "und"
ROWS_AT_ONCE = 128


def gram_slots(text: str) -> Iterator[np.ndarray]:
    """Hash slots of all n-grams of a text in lower case, one array per n."""
    octets = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    code = np.zeros(len(octets) + 1, np.uint32)
    for n in range(1, min(LONGEST_GRAM, len(octets)) + 1):
        code = (code[:-1] << np.uint32(8)) | octets[n - 1:]
        yield ((code + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)


def present_slots(text: str) -> np.ndarray:
    present = np.zeros(1 << SLOT_BITS, bool)
    for slots in gram_slots(text):
        present[slots] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class LanguageModel:
    """`column` numbers the n-gram slots that landmarks have from 1 on; others
    share number 0. `weights` has a row per number and a column per language."""

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Regression outputs per text and language: near 1 for the language
        of the text and near -1 for others."""
        out = np.zeros((len(texts), len(self.languages)), np.float32)
        for start in range(0, len(texts), ROWS_AT_ONCE):
            part = texts[start:start + ROWS_AT_ONCE]
            present = np.zeros((len(part), len(self.weights)), np.float32)
            for row, text in zip(present, part):
                for slots in gram_slots(text):
                    row[self.column[slots]] = 1
            present[:, 0] = 0
            size = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
            out[start:start + len(part)] = present @ self.weights / size
        return out


def train(samples: list[tuple[str, np.ndarray]], landmarks_per_language: int = LANDMARKS_PER_LANGUAGE) -> LanguageModel:
    """Fit the scorers to (language, n-gram slots) pairs."""
    languages = sorted({language for language, _ in samples})
    if not languages:
        return LanguageModel([], np.zeros(1 << SLOT_BITS, np.int32), np.zeros((1, 0), np.float32))
    landmarks = [s for name in languages
                 for s in [slots for language, slots in samples if language == name][:landmarks_per_language]]
    column = np.zeros(1 << SLOT_BITS, np.int32)
    known = np.unique(np.concatenate(landmarks))
    column[known] = np.arange(1, len(known) + 1)

    def rows(several: list[np.ndarray]) -> np.ndarray:
        present = np.zeros((len(several), len(known) + 1), np.float32)
        for row, slots in zip(present, several):
            row[column[slots]] = 1
        present[:, 0] = 0
        return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))

    marks = rows(landmarks)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-6 * values.max()
    whiten = vectors[:, used] / np.sqrt(values[used])
    kernel = np.concatenate([rows([s for _, s in samples[i:i + ROWS_AT_ONCE]]) @ marks.T
                             for i in range(0, len(samples), ROWS_AT_ONCE)])
    features = kernel @ whiten
    truth = np.array([[1.0 if language == name else -1.0 for name in languages] for language, _ in samples])
    dual = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ truth)
    return LanguageModel(languages, column, (marks.T @ (whiten @ dual)).astype(np.float32))


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                  sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most `sample_per_language` distinct texts of each language.

    Each language's texts are dealt to as many buckets by their hash, and each
    bucket gives one: copies count once, and the order of rows plays no part.
    Rows without text or language are not used.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    rows = rows.withColumn("draw", F.xxhash64("text"))
    place = F.pmod("draw", F.lit(sample_per_language)).cast("int").alias("place")
    drawn = rows.groupBy("language", place).agg(F.min("draw").alias("draw"))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [present_slots(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("language"), batch.column("place"), pa.array(values, pa.binary())],
                                             names=["language", "place", "slots"])

    # The drawn rows are few by the bound above, so they are sent to the texts.
    # Of a text's copies, one per task goes on.
    texts = rows.join(F.broadcast(drawn), ["language", "draw"]).groupBy("language", "place").agg(F.first("text").alias("text"))
    sample = texts.mapInArrow(slots, "language string, place int, slots binary")
    found = sorted(sample.collect(), key=lambda r: (r.place, r.language))
    return train([(r.language, np.frombuffer(r.slots, np.int32)) for r in found])


def add_language(documents: DataFrame, model: LanguageModel, text: str = "text",
                 predicted: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the language of every whole text, and a score from 0 to 1.

    Texts that are NULL or have no letter get `und` and score 0, as do all
    texts if the model has learned no language. Every row stays; columns named
    as the added ones are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        def compute(rows: pa.RecordBatch) -> list[pa.Array]:
            texts, known = texts_of(rows, text), sent.value
            if not known.languages:
                return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
            scores = known.scores(texts)
            lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
            names = np.where(lettered, np.array(known.languages, object)[scores.argmax(axis=1)], UNDETERMINED)
            sure = np.where(lettered, np.clip((scores.max(axis=1) + 1) / 2, 0, 1), 0)
            return [pa.array(names, pa.string()), pa.array(sure, pa.float64())]
        return compute

    return add_columns(documents, text, f"`{predicted}` string, `{score}` double", prepare)
