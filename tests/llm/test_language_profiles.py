import random
from collections import Counter

import pytest

from tarmac.llm import language_profiles

SYLLABLES = {"aa": ["ka", "lo", "mi", "tun", "é"], "bb": ["sch", "er", "ei", "ung", "ß"], "cc": ["да", "не", "то", "ов"]}


def made_up(rng: random.Random, language: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def plain_counts(text: str) -> Counter:
    """N-grams of one to three characters, counted one by one."""
    spaced = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    if not spaced.strip():
        return Counter()
    grams = [spaced[i:i + n] for n in (1, 2, 3) for i in range(len(spaced) - n + 1)]
    return Counter(gram for gram in grams if gram != " ")


def number(gram: str) -> int:
    value = 0
    for c in gram:
        value = (value << language_profiles.BITS) + ord(c)
    return value


@pytest.mark.parametrize("piece", [1_000_000, 3, 7])
def test_n_grams_equal_a_plain_count(monkeypatch, piece):
    monkeypatch.setattr(language_profiles, "PIECE", piece)
    for text in ["", "1 2", "a", "Ab, ab!", "Öl  und\nÖl 42x", "να 的a", "aaaa bbb a" * 5]:
        grams, times = language_profiles.n_grams(text)
        assert dict(zip(grams.tolist(), times.tolist())) == {number(g): n for g, n in plain_counts(text).items()}


def test_distance_counts_places_and_missing_n_grams(spark):
    docs = spark.createDataFrame([("abab", "x"), ("cd", "y")], "text string, lang string")
    profiles = language_profiles.fit(docs)
    order = {name: [g for _, g in sorted((-n, number(g)) for g, n in plain_counts(text).items())]
             for text, name in docs.collect()}
    mine = [g for _, g in sorted((-n, number(g)) for g, n in plain_counts("ab cd").items())]
    expected = [sum(abs(i - order[name].index(g)) if g in order[name] else language_profiles.PROFILE
                    for i, g in enumerate(mine)) for name in ("x", "y")]
    assert profiles.languages == ["x", "y"]
    assert language_profiles.distances([language_profiles.ranked("ab cd")], profiles).tolist() == [expected]


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    names = sorted(SYLLABLES)
    rows = [(i, made_up(rng, names[i % 3], rng.randint(3, 60)), names[i % 3], 0.5) for i in range(300)]
    odd = [(300, None, "aa", 0.1), (301, "", "aa", 0.1), (302, "12 !?", "bb", 0.1), (303, rows[0][1], None, 0.1),
           (None, rows[1][1], None, 0.1), (303, "ß" * 50_000, None, 0.1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double").repartition(3)
    profiles = language_profiles.fit(docs.where("doc_id < 200 or doc_id >= 300"))
    found = [(r.doc_id, r.language, r.score) for r in language_profiles.predict(docs, profiles).collect()]
    assert len(found) == 306 and all(0 <= score <= 1 for *_, score in found)
    assert sum(language == names[i % 3] for i, language, _ in found if i is not None and 200 <= i < 300) >= 98
    assert [f[1:] for f in sorted(found, key=str) if f[0] in (300, 301, 302)] == [("und", 0.0)] * 3
    assert {language for i, language, _ in found if i == 303} == {"aa", "bb"}


def test_without_languages(spark, corpus):
    docs = corpus(["some text", None])
    profiles = language_profiles.fit(docs.selectExpr("*", "string(null) lang"))
    assert [r.language for r in language_profiles.predict(docs, profiles).collect()] == ["und", "und"]
    assert language_profiles.predict(docs.limit(0), profiles).count() == 0


def test_a_column_of_other_values_is_refused(spark, monkeypatch):
    monkeypatch.setattr(language_profiles, "MOST_LANGUAGES", 2)
    monkeypatch.setattr(language_profiles, "PROFILE", 3)
    docs = spark.range(9).selectExpr("'abc' text", "string(id) lang")
    with pytest.raises(ValueError, match="more values"):
        language_profiles.fit(docs)
