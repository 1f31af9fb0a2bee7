"""The bigram model against a plain implementation with dictionaries, and held-out likelihood."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tarmac.llm import language_model


def plain_scores(training: list, texts: list) -> list[tuple]:
    """(tokens, known, base score, model score) of each text."""
    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    counts, pairs = Counter(), Counter()
    for text in training:
        before = None
        for token in tokens(text):
            counts[token] += 1
            pairs[before, token] += 1
            before = token
    follows, comes_after = defaultdict(Counter), Counter()
    for (before, token), times in pairs.items():
        follows[before][min(times, 3)] += 1
        comes_after[token] += 1
    off, word_off = (language_model.discounts(np.array([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]))
                     for c in (pairs, comes_after))
    types, size = len(pairs), len(counts)
    left_over = sum(word_off[min(n, 3) - 1] for n in comes_after.values()) / types

    def probability(before, token):
        n = comes_after[token]
        alone = (n - word_off[min(n, 3) - 1] if n else 0) / types + left_over / (size + 1)
        if not counts[before]:
            return alone
        n = pairs[before, token]
        share = sum(off[k - 1] * follows[before][k] for k in (1, 2, 3)) / counts[before]
        return (n - off[min(n, 3) - 1] if n else 0) / counts[before] + share * alone

    found = []
    for text in texts:
        row, total = tokens(text), sum(counts.values())
        found.append((len(row), sum(counts[t] > 0 for t in row),
                      sum(math.log10((counts[t] + 1) / (total + size + 1)) for t in row),
                      sum(math.log10(probability(b, t)) for b, t in zip([None, *row], row))))
    return found


@pytest.mark.parametrize(("part_chars", "common"), [(32_000_000, 5_000), (700, 5_000), (700, 3)])
def test_scores_equal_a_plain_model(corpus, monkeypatch, part_chars, common):
    monkeypatch.setattr(language_model, "PART_CHARS", part_chars)
    monkeypatch.setattr(language_model, "COMMON", common)
    rng = random.Random(2)
    words = [f"W{min(rng.randint(0, 60), rng.randint(0, 60))}" for _ in range(6000)]
    texts = [None, "", "  ", "x" * 100, *(" ".join(words[i:i + 40]) for i in range(0, 6000, 40))]
    model = language_model.build(corpus(texts[:100]))
    scored = {r.doc_id: tuple(r)[1:] for r in language_model.score(corpus(texts), model).collect()}
    for i, expected in enumerate(plain_scores(texts[:100], texts)):
        assert scored[i] == pytest.approx(expected, rel=1e-9)


def test_probabilities_of_all_words_sum_to_one(corpus):
    model = language_model.build(corpus(["a b a c", "b a", "c c a b", None]))
    known, _, _ = language_model.tokens([b"a b c"])
    unknown, _, _ = language_model.tokens([b"other"])
    for before in (*known, unknown[0]):
        found = np.append(known, unknown[0])
        logs = language_model.log_probabilities(model, found, np.full(len(found), before, np.uint64))[1]
        assert (10 ** logs).sum() == pytest.approx(1)


def test_held_out_text_of_the_same_kind_is_likelier(corpus):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["the cat", "a dog", "sat down", "ran off"]) for _ in range(30)) for _ in range(50)]
    shuffled = [" ".join(rng.sample(text.split(), 60)) for text in texts[40:]]
    model = language_model.build(corpus(texts[:40]))
    scores = {r.doc_id: r.score for r in language_model.score(corpus([*texts[40:], *shuffled]), model).collect()}
    assert min(scores[i] for i in range(10)) > max(scores[i] for i in range(10, len(scores)))


def test_empty_tables(corpus):
    model = language_model.build(corpus(["a"]).limit(0))
    assert model.tokens == 0
    assert language_model.score(corpus(["a b"]), model).first().n_known == 0
    assert language_model.score(corpus(["a b"]).limit(0), model).count() == 0


def test_a_missing_part_is_an_error(corpus, monkeypatch):
    docs = corpus(["a b a c", "b a"])
    model = language_model.build(docs)
    elsewhere = replace(model, folder=model.folder + "-elsewhere")
    with pytest.raises(Exception, match="No such file"):
        language_model.score(docs, elsewhere).collect()
    monkeypatch.setattr(language_model, "_written", lambda folder: {"bigrams": frozenset(), "words": frozenset()})
    with pytest.raises(FileNotFoundError, match="missing"):
        language_model.build(docs)
