"""Encoding equals the tokenizers library and decodes to the same text; token
files give back every document and detect damage."""

import os
import struct
import tempfile
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytraffic.llm import bpe, token_files
from skytraffic.llm.pieces import default_vocabulary, read_vocabulary


LIBRARY = Tokenizer.from_file(default_vocabulary())


def _ids(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"])) | st.text("ab 's\n=é1<|endoftext>"))
def test_encoding_is_exact(text):
    codec = bpe.codec(read_vocabulary(default_vocabulary()))
    found, = codec.encode([text])
    assert found == _ids(LIBRARY, text)
    assert codec.decode(found) == text


def test_every_row_is_encoded_and_decoded(documents, no_documents, odd_rows):
    encoded = bpe.encode_texts(documents)
    assert encoded.columns == documents.columns  # the clashing column is replaced
    got = Counter((r.doc_id, r.text, bytes(r.token_ids), r.decoded_text) for r in bpe.decode_tokens(encoded).collect())
    assert got == Counter((i, t, _ids(LIBRARY, t), t or "") for i, t, *_ in odd_rows)
    assert bpe.decode_tokens(bpe.encode_texts(no_documents)).collect() == []


def test_token_files_round_trip(spark, documents, no_documents, odd_rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = token_files.write_token_files(documents, folder)
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.start)
    end = struct.pack("<I", token_files.END_TOKEN)
    assert Counter((r.doc_id, bytes(r.token_ids)) for r in rows) == Counter((i, _ids(LIBRARY, t) + end) for i, t, *_ in odd_rows)
    known = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert known == sorted(known)
    assert [r.start for r in rows] == [sum(len(q.token_ids) // 4 for q in rows[:n]) for n in range(len(rows))]
    chosen = token_files.read_token_files(spark, files, {3, 24}).collect()
    assert sorted(r.doc_id for r in chosen) == [3, 3, 3, 24]
    empty = token_files.write_token_files(no_documents, folder + "/empty")
    assert token_files.read_token_files(spark, empty).collect() == []


def test_damaged_frame_is_noticed():
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "one.zst")
    with pa.OSFile(path, "wb") as file:
        writer = token_files.TokenFileWriter(file)
        writer.add(1, struct.pack("<I", 7) * 1000)
        writer.frames[0] = (*writer.frames[0][:2], writer.frames[0][2] ^ 1)  # a wrong checksum
        writer.finish()
    with pa.OSFile(path) as file, pytest.raises(ValueError, match="damaged"):
        list(token_files.TokenFileReader(file).read())
