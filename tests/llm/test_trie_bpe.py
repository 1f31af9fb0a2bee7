"""The trie encoder must agree with the tokenizers library on any text."""

import hashlib
import random

from tokenizers import Tokenizer

from tarmac.llm import trie_bpe

ODD_TEXTS = [None, "", " \n\t ", "a", "aaaa aaaaaaa aaaaaaaaaaaaaaaaaaaaa", "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
             "\x1c a\x1cb  ﬁ İ ΟΔΟΣ é ́x", "日本語 😀👨‍👩‍👧 12345 ½ⅷ", "don't can'T 's's'd", "same", "same",
             "word " * 30_000]


def random_texts(alphabet: str, count: int) -> list[str]:
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 50))) for _ in range(count)]


def test_ids_and_text_equal_the_library(corpus):
    texts = ODD_TEXTS + random_texts("abcdethinour'sé .,<|>0😀\n", 2000) + random_texts("aeinths", 2000)
    path = trie_bpe.tokenizer_path()
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in trie_bpe.encode(corpus(texts), path, decoded=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_decoding_stored_ids(corpus):
    path = trie_bpe.tokenizer_path()
    encoded = trie_bpe.encode(corpus(ODD_TEXTS), path)
    both = trie_bpe.encode(corpus(ODD_TEXTS), path, decoded=True)
    assert sorted(trie_bpe.decode(encoded, path).collect()) == sorted(both.collect())


def test_digests(corpus, spark):
    rows = {r.doc_id: r for r in trie_bpe.digest(corpus(["Hello", None]), trie_bpe.tokenizer_path()).collect()}
    ids = Tokenizer.from_file(trie_bpe.tokenizer_path()).encode("Hello", add_special_tokens=False).ids
    assert rows[0].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert rows[1].n_tokens == 0
    assert rows[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert trie_bpe.digest(spark.createDataFrame([], "doc_id long, text string"), trie_bpe.tokenizer_path()).count() == 0


def test_full_stores_change_no_result():
    encoder = trie_bpe.TrieEncoder(trie_bpe.read_spec(trie_bpe.tokenizer_path()))
    texts = [t.encode() for t in random_texts("aeinths ", 300)]
    small = trie_bpe.WordIds(encoder.words, kept=10)
    assert [small.texts([t])[0] for t in texts] == trie_bpe.WordIds(encoder.words).texts(texts)
