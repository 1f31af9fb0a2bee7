"""Exact round trips of token ids through the coder and its files."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import range_coder, token_store
from tarmac.llm.trie_bpe import tokenizer_path


def sequences():
    rng = np.random.default_rng(1)
    yield from ([], [0], [65_535], [5] * 3000, list(range(2500)), [0] * 1024, [65_535] * 1025)
    yield from (rng.integers(0, 65_536, 5000), rng.integers(0, 3, 5000), rng.zipf(1.3, 20_000) % 49_408)


@pytest.mark.parametrize("lanes", [1, 3, 4096])
def test_coder_round_trip(monkeypatch, lanes):
    monkeypatch.setattr(range_coder, "LANES", lanes)
    for ids in map(np.array, sequences()):
        assert range_coder.decode(range_coder.encode(ids.astype(int))).tolist() == ids.tolist()


def test_predictable_ids_are_small_and_damage_is_found():
    coded = range_coder.encode(np.tile(np.arange(50), 400))
    assert len(coded) < 20_000
    damaged = bytearray(coded)
    damaged[170] ^= 1  # within the first block
    with pytest.raises(ValueError, match="block"):
        range_coder.decode(bytes(damaged))
    with pytest.raises(ValueError, match="below"):
        range_coder.encode(np.array([65_536]))


@pytest.mark.parametrize("segment", [1, 50, 10**6])
def test_files_hold_every_document_in_order(corpus, spark, scratch, monkeypatch, segment):
    monkeypatch.setattr(token_store, "SEGMENT_IDS", segment)
    texts = [None, "", "Hello again", "<|endoftext|> é", *(f"number {i} " * (i % 40) for i in range(200))]
    token_store.write(corpus(texts), tokenizer_path(), f"{scratch}/ids")
    library, start = Tokenizer.from_file(tokenizer_path()), 0
    for row in token_store.read(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_odd_ids_and_empty_table(spark, scratch):
    docs = spark.createDataFrame([(None, "a"), (3, "b"), (3, None)], "doc_id long, text string")
    token_store.write(docs, tokenizer_path(), f"{scratch}/odd")
    assert [r.doc_id for r in token_store.read(spark, f"{scratch}/odd").orderBy("start").collect()] == [None, 3, 3]
    token_store.write(docs.limit(0), tokenizer_path(), f"{scratch}/none")
    assert token_store.read(spark, f"{scratch}/none").count() == 0
