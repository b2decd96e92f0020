"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from lakeshop.llm.byte_bpe import decode_documents, encode_documents, load_bpe, tokenizer_file
from lakeshop.llm.packing import END_OF_DOCUMENT, SEQUENCE_TOKENS, pack_documents
from tests.llm.made_up import documents, odd_texts


def test_ids_and_text_equal_the_library(spark):
    texts, path = odd_texts(), tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = decode_documents(encode_documents(documents(spark, texts), path), path).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["text"] == library.decode(ids, skip_special_tokens=False) == (texts[r["doc_id"]] or "")
    assert encode_documents(documents(spark, texts).limit(0), path).count() == 0


def test_random_characters_equal_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    library, bpe, draw = Tokenizer.from_file(path), load_bpe(path), random.Random(5)
    alphabet = " \t\n\r\x0b\x1c\x85\xa0 　abcTHE'stll12.,!é漢🙂"
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 60))) for _ in range(3000)]
    assert [bpe.encode(t) for t in texts] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_every_token_has_one_place(spark):
    texts, path = odd_texts(), tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(documents(spark, texts), path).collect()
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, END_OF_DOCUMENT], "<u4") for t in texts]
    places, starts = {}, {}
    for r in pieces:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        starts.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
    assert set(starts) == set(range(len(texts)))
    for runs, total in [(places[s], None) for s in places] + [(starts[d], len(ids[d])) for d in starts]:
        end = 0
        for start, length in sorted(runs):
            assert start == end and length > 0
            end += length
        assert end == total if total else end <= SEQUENCE_TOKENS
    assert len(places) <= 1.05 * sum(map(len, ids)) / SEQUENCE_TOKENS + 1
    assert pack_documents(documents(spark, texts).limit(0), path).count() == 0


def test_decoding_marks_broken_characters():
    bpe = load_bpe(tokenizer_file("byte_bpe_50k.json"))
    half = bpe.encode("漢")[:1]
    assert bpe.decode(half) == "�"
    assert hashlib.sha256(bpe.decode(bpe.encode("a\x00b")).encode()).digest() == hashlib.sha256(b"a\x00b").digest()
