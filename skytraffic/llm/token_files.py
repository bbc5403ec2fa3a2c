"""Token files: documents as independently compressed frames with a seek table.

A file holds one Zstandard frame per document (long ones take several), an
index frame with each document's id, token count and first frame, and at the
end a seek table in the layout of the Zstandard seekable format: compressed
size, size and checksum of every frame. A reader loads the table and the index
and then decompresses only the frames of the documents it wants.
"""

from __future__ import annotations

import struct
from collections.abc import Container, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytraffic.llm.batches import slices, texts_of
from skytraffic.llm.files import new_file, one_task_per_file, open_file
from skytraffic.llm.pieces import (PieceEncoder, PieceSplitter, byte_of_character, default_vocabulary,
                                   read_vocabulary)

END_TOKEN = 2
FRAME_BYTES = 4 << 20
# Fields of the seekable format: magic numbers and the flag for checksums.
SKIPPABLE, SEEKABLE, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("tokens", "<u8"), ("frame", "<u4"), ("known", "<u4")])
FILES = "part int, path string, documents bigint, tokens bigint"
ROWS = "doc_id bigint, start bigint, token_ids binary"


@lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> PieceEncoder:
    """Encodes with the tokenizers library, each distinct piece of text once.

    Pieces are already split, so they go straight to the library's model.
    """
    model, split = Tokenizer.from_str(vocabulary).model, PieceSplitter(vocabulary)
    written = {byte: character for character, byte in byte_of_character().items()}

    def encode_new(pieces: Sequence[str]) -> list[bytes]:
        tokens = ([split.added[piece]] if piece in split.added
                  else [token.id for token in model.tokenize(piece.encode().decode("latin-1").translate(written))]
                  for piece in pieces)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in tokens]

    return PieceEncoder(split, encode_new)


class TokenFileWriter:
    def __init__(self, file: pa.NativeFile):
        self.file, self.pack = file, zstandard.ZstdCompressor(level=1)
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int, int, int]] = []

    def _frame(self, data: bytes) -> None:
        packed = self.pack.compress(data)
        self.file.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id or 0, len(ids) // 4, len(self.frames), doc_id is not None))
        for start in range(0, len(ids), FRAME_BYTES):
            self._frame(ids[start:start + FRAME_BYTES])

    def finish(self) -> None:
        self._frame(np.array(self.documents, DOCUMENT).tobytes())
        table = np.array(self.frames, FRAME).tobytes()
        self.file.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                        + struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE))


class TokenFileReader:
    def __init__(self, file: pa.NativeFile):
        self.file, self.unpack = file, zstandard.ZstdDecompressor()
        end = file.size()
        file.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a token file: the seek table is missing")
        file.seek(end - 9 - count * FRAME.itemsize)
        self.frames = np.frombuffer(file.read(count * FRAME.itemsize), FRAME)
        self.places = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        self.documents = np.frombuffer(self._frame(count - 1), DOCUMENT)

    def _frame(self, number: int) -> bytes:
        packed, size, checksum = self.frames[number].tolist()
        self.file.seek(int(self.places[number]))
        data = self.unpack.decompress(self.file.read(packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged: its checksum differs")
        return data

    def read(self, wanted: Container[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """Id, place of the first token in the file, and tokens of each document
        in order; only the `wanted` ones' frames are read, if given."""
        start = 0
        lasts = [*self.documents["frame"][1:].tolist(), len(self.frames) - 1]
        for (doc_id, tokens, first, known), last in zip(self.documents.tolist(), lasts):
            if wanted is None or known and doc_id in wanted:
                yield doc_id if known else None, start, b"".join(map(self._frame, range(first, last)))
            start += tokens


def write_token_files(documents: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id",
                      end_token: int = END_TOKEN, vocabulary_path: str | None = None) -> list[tuple[int, str, int, int]]:
    """Encode all documents into token files in ascending order of doc_id.

    Each document ends with `end_token`. NULL counts as the empty text; a NULL
    doc_id comes first, and repeated ids stand side by side. Returns number,
    path, documents and tokens of every file, in order. Files hold a range of
    ids each and are as large as a shuffle partition.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path or default_vocabulary()))
    end = struct.pack("<I", end_token)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, encode = f"tokens-{part:06d}.zst", library_encoder(vocabulary.value)
        with new_file(folder, name) as file:
            writer = TokenFileWriter(file)
            for batch in batches:
                for rows in slices(batch, "text"):
                    for number, ids in zip(rows.column("doc_id").to_pylist(), encode(texts_of(rows, "text"))):
                        writer.add(number, ids + end)
            writer.finish()
        totals = len(writer.documents), sum(d[1] for d in writer.documents)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]),
                                          *(pa.array([n], pa.int64()) for n in totals)],
                                         names=["part", "path", "documents", "tokens"])

    ordered = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return sorted(tuple(row) for row in ordered.mapInArrow(write, FILES).collect())


def read_token_files(spark: SparkSession, files: list[tuple[int, str, int, int]],
                     wanted: Container[int] | None = None) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before it,
    over all files) and token_ids (little-endian unsigned 32-bit integers)."""
    starts = np.cumsum([0, *(tokens for *_, tokens in files)]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            ids, places, tokens = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int64()),
                                               pa.array(tokens, pa.binary())], names=["doc_id", "start", "token_ids"])

        for listed in batches:
            for path, before in zip(listed.column("path").to_pylist(), listed.column("start").to_pylist()):
                with open_file(path) as file:
                    rows, size = [], 0
                    for doc_id, start, ids in TokenFileReader(file).read(wanted):
                        rows.append((doc_id, before + start, ids))
                        size += len(ids)
                        if size >= FRAME_BYTES:
                            yield batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch(rows)

    listed = [(path, start) for (_, path, documents, _), start in zip(files, starts) if documents]
    return one_task_per_file(spark, listed, "path string, start bigint").mapInArrow(read, ROWS)
