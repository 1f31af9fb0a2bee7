"""Byte-pair encoding by a depth-first walk over the trie of distinct words, and decoding.

The last token of a word's encoding depends only on the word's shorter prefixes: it is the one
token that ends the prefix and follows the last token before it without a merge across their
border. Words are walked in sorted order, which is the depth-first order of their trie, so each
shared prefix is solved once and its last-token state is passed down to every word below it.

Texts are normalised and split as the tokenizer file says; a null text is an empty one and gives
no ids. Rows keep their ``doc_id``, repeated or null ones too; other columns are not read.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import documents
from tarmac.llm.word_ids import WordIds

TOKENIZER_FILE = "word_bpe_49k.json"
#: Token pairs whose border check a worker keeps; beyond it the store is emptied.
KEPT_PAIRS = 300_000


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file of that name in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TrieEncoder:
    """Encodes distinct words with the merges of a ``tokenizers`` BPE file (JSON text)."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        parsed = json.loads(spec)
        model = parsed["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._ids: dict[str, int] = model["vocab"]
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._added = added
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        library = Tokenizer.from_str(spec)
        self._normalise = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        #: Whether a run of letters is one piece, in small letters; that spares most words the library's calls.
        self._letters_stay = [piece for piece, _ in self._split(self._normalise("AbcXyz"))] == ["abcxyz"]

        self._merge: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int]] = {}
        made: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self._ids[left], self._ids[right]
            whole = self._ids[left + right]
            self._merge[pair] = rank
            parts[whole], made[whole] = pair, rank
        self._right_edge = {t: self._edge(t, 1, parts, made) for t in self._ids.values()}
        self._left_edge = {t: self._edge(t, 0, parts, made) for t in self._ids.values()}
        self._follows: dict[tuple[int, int], bool] = {}
        reachable = {text: t for text, t in self._ids.items()
                     if t not in parts or self._stays_apart(*parts[t], before=made[t])}
        end = self._suffix
        self._inner = self._endings({x: t for x, t in reachable.items() if not end or not x.endswith(end)})
        self._final = self._endings({x.removesuffix(end): t for x, t in reachable.items() if x.endswith(end)})

    @staticmethod
    def _endings(tokens: dict[str, int]) -> dict[str, int]:
        """Every ending of a token's text: the token that it is, or -1 if it only ends longer ones."""
        return {text[i:]: -1 for text in tokens for i in range(1, len(text))} | tokens

    @staticmethod
    def _edge(token: int, side: int, parts: dict, made: dict) -> list[tuple[int, float]]:
        """The token's parts that touch one of its ends, each with the rank of the merge that uses it up."""
        edge, used = [(token, float("inf"))], token
        while used in parts:
            edge.append((parts[used][side], made[used]))
            used = parts[used][side]
        return edge

    def _stays_apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge of a rank under ``before`` crosses the border of two neighbouring tokens.

        A merge across the border happens if it is due before either part is used up by its own
        token. Of equal merges the leftmost comes first, so at equal rank the border one wins
        only against a merge to its right.
        """
        for a, a_used in self._right_edge[left]:
            for b, b_used in self._left_edge[right]:
                rank = self._merge.get((a, b))
                if rank is not None and rank < before and rank < a_used and rank <= b_used:
                    return False
        return True

    def _may_follow(self, left: int, right: int) -> bool:
        known = self._follows.get((left, right))
        if known is None:
            if len(self._follows) >= KEPT_PAIRS:
                self._follows.clear()
            known = self._follows[left, right] = self._stays_apart(left, right)
        return known

    def _last_token(self, word: str, end: int, states: list, endings: dict[str, int]) -> tuple[int, int] | None:
        """The state of ``word[:end]``: its last token, and the length of the prefix before that."""
        for start in range(end - 1, -1, -1):
            token = endings.get(word[start:end])
            if token is None:
                return None
            if token >= 0 and (not start or states[start] and self._may_follow(states[start][0], token)):
                return token, start
        return None

    def pieces(self, pieces: list[str]) -> dict[str, list[int]]:
        """The ids of each distinct piece of text, given in the tokenizer's byte alphabet."""
        found: dict[str, list[int]] = {}
        states: list[tuple[int, int] | None] = [None]
        before = ""
        for piece in sorted(pieces):
            shared, most = 0, min(len(before), len(piece) - 1)
            while shared < most and before[shared] == piece[shared]:
                shared += 1
            del states[shared + 1:]
            for end in range(shared + 1, len(piece)):
                states.append(self._last_token(piece, end, states, self._inner))
            state = self._last_token(piece, len(piece), states, self._final)
            ids = []
            while state:
                ids.append(state[0])
                state = states[state[1]]
            found[piece] = ids[::-1]
            before = piece[:-1]
        return found

    def words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        split = [self._pieces_of(word.decode()) for word in words]
        ids = self.pieces(list({p for row in split for p in row if isinstance(p, str)}))
        for row in split:
            yield np.array([i for p in row for i in (ids[p] if isinstance(p, str) else [p])], "<i4").tobytes()

    def _pieces_of(self, word: str) -> list[str | int]:
        """The word's pieces; a special token's own text stands as its id."""
        if self._letters_stay and word.isascii() and word.isalpha():
            return [word.lower()]
        if self._added_pattern is None or not self._added_pattern.search(word):
            return [piece for piece, _ in self._split(self._normalise(word))]
        row: list[str | int] = []
        for part in self._added_pattern.split(word):
            if part in self._added:
                row.append(self._added[part])
            elif part:
                row += [piece for piece, _ in self._split(self._normalise(part))]
        return row


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordIds:
    """One encoder for each worker process, kept from task to task."""
    return WordIds(TrieEncoder(spec).words)


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_batches(batches: Iterable[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id`` and ``text`` to batches of ``doc_id`` and ``ids``."""
    encoder = _encoder(spec)
    for batch in documents.slices(batches):
        ids = documents.list_column(encoder.texts(documents.text_bytes(batch)), "<i4")
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])


def decode_batches(batches: Iterable[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    """Adds ``decoded``: the tokens of each row's ``ids``, special ones too, joined by a space."""
    tokens = _tokens(spec)
    for batch in batches:
        lists = batch.column("ids")
        ends, values = lists.offsets.to_pylist(), lists.values
        texts = [" ".join(map(tokens.__getitem__, values[a:b].to_numpy().tolist())) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                         [*batch.schema.names, "decoded"])


def encode(docs: DataFrame, path: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every whole text, without special tokens around it.

    With ``decoded``, also the text that the ids stand for, made by the same worker.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode_batches(batches, spec.value)
        return decode_batches(encoded, spec.value) if decoded else encoded

    return documents.id_and_text(docs).mapInArrow(
        run, "doc_id long, ids array<int>" + ", decoded string" * decoded)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text that each row's ids stand for."""
    spec = encoded.sparkSession.sparkContext.broadcast(read_spec(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decode_batches(documents.slices(batches), spec.value)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


@lru_cache(maxsize=1)
def _tokens(spec: str) -> dict[int, str]:
    parsed = json.loads(spec)
    return {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: token count, and SHA-256 of its ids and of the text they decode to."""
    return digest(documents.read(spark, tables_dir), tokenizer_path())


def digest(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by a space) and ``decoded_sha256``."""
    return encode(docs, path, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
