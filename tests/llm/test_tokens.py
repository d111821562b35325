"""Tests for BPE encoding, decoding and sequence packing against the tokenizers library."""

import hashlib
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paydown.llm import bpe, queries, token_memo
from paydown.llm.arrays import get_byte_buffers
from paydown.llm.packing import pack
from paydown.llm.token_memo import TOKEN_ID, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    read_table_rows,
    with_conflicting_columns,
)

BYTE_FILE, WORD_FILE = map(
    tokenizer_file, (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)
)
EDGE_CASE_FRAGMENTS = [
    *"'stdm1²! \n\t \u0085́ΣS",
    "re",
    "ll",
    "  ",
    "aaa",
    "<|",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(BYTE_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(BYTE_FILE.read_text(encoding="utf-8"))


def pack_token_ids(tokenizer, text, *suffix_ids):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], TOKEN_ID).tobytes()


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1))
def test_encode_matches_library_and_round_trips(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == [pack_token_ids(library, text) for text in texts]
    assert vocabulary.decode(encoded) == texts


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_library(vocabulary, library, ids):
    packed = pa.array([np.array(ids, TOKEN_ID).tobytes()])
    assert vocabulary.decode(packed) == [library.decode(ids, skip_special_tokens=False)]


def test_forced_boundaries_split_word_without_changing_token_ids(vocabulary, library):
    word = "".join(np.random.default_rng(0).choice(list("abcqxzQXé漢"), 20_000))
    assert np.diff(vocabulary.cuts(*get_byte_buffers(pa.array([word])))).max() < 40
    assert vocabulary.encode(pa.array([word])).to_pylist() == [
        pack_token_ids(library, word)
    ]


def test_cache_evictions_and_collisions_do_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr(token_memo, "MEMO_FRAGMENTS", 50)
    vocabulary = bpe.Vocabulary(BYTE_FILE.read_text(encoding="utf-8"))
    for start in range(0, 200, 10):
        text = " ".join(str(number**3) for number in range(start, start + 30))
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            pack_token_ids(library, text)
        ]


def test_edge_case_and_duplicate_rows_round_trip(spark, library):
    texts = EDGE_CASE_TEXTS * 2
    docs = with_conflicting_columns(
        make_documents(spark, texts), "token_ids", "n_tokens", "ids"
    )
    actual = sorted(bpe.decode(bpe.encode(docs, BYTE_FILE), BYTE_FILE).collect())
    assert [row.token_ids for row in actual] == [
        pack_token_ids(library, text) for text in texts
    ]
    assert [(row.text, row.ids) for row in actual] == [
        (text or "", "mine") for text in texts
    ]
    assert sorted(bpe.round_trip(docs, BYTE_FILE).collect()) == actual
    assert bpe.encode(docs.limit(0), BYTE_FILE).isEmpty()
    with pytest.raises(ValueError, match="no plain byte-level BPE"):
        bpe.encode(docs, WORD_FILE)


def test_round_trip_report_matches_library(spark, small_folder, library):
    expected = []
    for row in read_table_rows(small_folder, "documents"):
        ids, text = pack_token_ids(library, row["text"]), (row["text"] or "").encode()
        digests = (hashlib.sha256(content).hexdigest() for content in (ids, text))
        expected.append((row["doc_id"], len(ids) // 4, *digests))
    assert sorted(queries.token_round_trip(spark, small_folder).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("file", [WORD_FILE, BYTE_FILE])
def test_pack_splits_documents_into_power_of_two_chunks(spark, file):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_FRAGMENTS),
        " ".join(EDGE_CASE_FRAGMENTS),
        *("so it goes " * n for n in range(40)),
    ]
    tokenizer = Tokenizer.from_file(str(file))
    docs = with_conflicting_columns(make_documents(spark, texts), "start")
    chunks = sorted(
        pack(docs, file, end_id=7, max_length=32, batch_tokens=64).collect()
    )

    chunks_by_doc = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.doc_id)
    ]
    for text, doc_chunks in zip(texts, chunks_by_doc, strict=True):
        ids, lengths = pack_token_ids(tokenizer, text, 7), [
            chunk.length for chunk in doc_chunks
        ]
        n_full, remainder = divmod(len(ids) // 4, 32)
        assert lengths == [32] * n_full + [
            bit for bit in (16, 8, 4, 2, 1) if remainder & bit
        ]
        assert all(
            chunk.token_ids == ids[4 * chunk.start :][: 4 * chunk.length]
            for chunk in doc_chunks
        )
        assert b"".join(chunk.token_ids for chunk in doc_chunks) == ids
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)
    batch_sizes = Counter((chunk.length, chunk.batch_no) for chunk in chunks)
    for (length, batch_no), n_sequences in batch_sizes.items():
        assert n_sequences * length == 64 or (length, batch_no + 1) not in batch_sizes


def test_packs_all_rows_with_duplicate_or_null_ids(spark):
    docs = make_documents_with_ids(spark, [(1, "a"), (1, "a"), (None, None)])
    chunks = (
        pack(docs, WORD_FILE, end_id=1).orderBy("doc_id").select("doc_id", "length")
    )
    assert chunks.collect() == [(None, 1), (1, 2), (1, 2)]
    assert pack(docs.limit(0), WORD_FILE, end_id=1).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack(docs, WORD_FILE, end_id=1, max_length=1000)


def test_packing_report_covers_every_token_exactly_once(spark, small_folder):
    tokenizer = Tokenizer.from_file(str(WORD_FILE))
    rows = read_table_rows(small_folder, "documents")
    remaining_by_doc = {
        row["doc_id"]: pack_token_ids(tokenizer, row["text"], 1) for row in rows
    }
    for chunk in sorted(queries.packed_sequences(spark, small_folder).collect()):
        remaining = remaining_by_doc[chunk.doc_id]
        assert (chunk.doc_tokens - chunk.start, chunk.offset) == (
            len(remaining) // 4,
            0,
        )
        assert (
            chunk.ids_crc32 == zlib.crc32(remaining[: 4 * chunk.length])
            and 2048 % chunk.length == 0
        )
        remaining_by_doc[chunk.doc_id] = remaining[4 * chunk.length :]
    assert not any(remaining_by_doc.values())
