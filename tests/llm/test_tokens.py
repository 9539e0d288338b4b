"""Token files and packing: exact round trips through the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from frames import documents, odd_texts, prose
from tokenizers import Tokenizer

from hackney.llm.packing import Windows, pack_documents
from hackney.llm.token_files import read_token_files, token_checksums, write_token_files
from hackney.llm.tokenizing import TextEncoder, default_tokenizer, slices


@pytest.fixture(scope="module")
def direct():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("text", ["", " ", "  two  spaces ", "don't 'twas we'll", "a\n b\n  c 　d", "x\x1cy\x85z",
                                  "<|endoftext|> inside", "snöw½, 12.5!", "tail...  \n", "́accent é"])
def test_remembered_pieces_encode_like_whole_texts(direct, text):
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = TextEncoder(f.read(), remembered=2)
    assert encoder.encode(text) == encoder.encode(text) == direct(text)


@pytest.mark.parametrize("text", ["a <|endoftext|> b.\nNew line", "<|endoftext|>", "word.\nNext, one\n\nmore 中文字\n\x1cx"])
def test_control_strings_get_their_own_ids_on_request(text):
    with open(default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    plain = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert TextEncoder(definition, control_ids=True).encode(text) == np.array(plain, "<u4").tobytes()


def test_long_texts_are_cut_without_changing_ids(direct):
    text = prose(4, 3000)
    parts = list(slices(text, 500))
    assert len(parts) > 10 and "".join(parts) == text
    assert b"".join(map(direct, parts)) == direct(text)


def test_token_files_return_every_document_in_order(spark, scratch, direct):
    path = os.path.join(scratch, "token-files")
    write_token_files(documents(spark, odd_texts()), path)
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 1, 1, 2, 3, 4, 5, 6, 7, 8]
    expected = sorted(direct(t) + bytes(4) for _, t in odd_texts())
    assert sorted(np.array(r.token_ids, "<u4").tobytes() for r in rows) == expected
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    sums = {r.start: r.ids_crc32 for r in token_checksums(read_token_files(spark, path)).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) for r in rows}


def test_lengths_are_read_without_ids(spark, scratch):
    path = os.path.join(scratch, "token-files-lengths")
    write_token_files(documents(spark, {1: "a b", 2: "c"}), path)
    plan = read_token_files(spark, path).select("doc_id", "n_tokens")._jdf.queryExecution().toString()
    assert "token_ids" not in plan.rsplit("ReadSchema", 1)[1]


def test_packing_places_every_id_once(spark, direct):
    docs = documents(spark, odd_texts())
    pieces = pack_documents(docs, length=128, open_windows=3, with_ids=True).collect()
    assert all(zlib.crc32(np.array(p.token_ids, "<u4").tobytes()) == p.ids_crc32 for p in pieces)
    expected = sum(len(direct(t)) // 4 + 1 for _, t in odd_texts())
    assert sum(p.length for p in pieces) == expected
    by_sequence: dict = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        filled = by_sequence.get(p.sequence_id, 0)
        assert p.offset == filled and filled + p.length <= 128
        by_sequence[p.sequence_id] = filled + p.length
    long = sorted((p.start, tuple(p.token_ids)) for p in pieces if p.doc_id == 5)
    assert np.array([i for _, ids in long for i in ids], "<u4").tobytes() == direct(dict(odd_texts())[5]) + bytes(4)


def test_open_windows_stay_few_and_take_the_tightest_fit():
    windows = Windows(10, 2)
    assert windows.place(6, "a") is None and windows.place(7, "b") is None
    assert windows.place(3, "c") == ["b", "c"]
    assert windows.place(5, "d") is None
    assert windows.place(8, "e") == ["a"] and len(windows.open) == 2


def test_empty_tables(spark, scratch):
    none = documents(spark, {1: "x"}).limit(0)
    assert pack_documents(none).count() == 0
    write_token_files(none, os.path.join(scratch, "no-tokens"))
    assert read_token_files(spark, os.path.join(scratch, "no-tokens")).count() == 0
