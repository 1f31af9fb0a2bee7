"""Near-duplicate components against a comparison of all pairs."""

import random

import numpy as np
import pytest

from tarmac.llm import shingle_join


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def compared(texts: list, size: int, percent: int) -> list[int]:
    """The smallest connected id of each text, from all pairs."""
    sets, root = [shingles(text, size) for text in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if one and 100 * shared >= percent * (len(one) + len(sets[j]) - shared) and sets[j]:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(texts))]


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        i = rng.randrange(len(words))
        words[i:i + rng.randint(0, 1)] = [f"w{rng.randint(0, 999)}"] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_equal_all_pairs(corpus, size, percent):
    rng = random.Random(size)
    texts = [None, "", "  ", "One", "one", "one two", "ONE two\n", "a a a a a a a", "a a a a a a a a a"]
    for length in (8, 12, 19, 40, 150, 700):
        for _ in range(4):
            first = " ".join(f"w{rng.randint(0, 999)}" for _ in range(length))
            texts += [first, first.upper()]
            for _ in range(12):  # chains of copies of copies
                texts.append(edited(rng, rng.choice([first, texts[-1]]), rng.randint(1, 1 + length // 40)))
    rng.shuffle(texts)
    got = {r.doc_id: r for r in shingle_join.components(corpus(texts), size, percent).collect()}
    assert [got[i].component_id for i in range(len(texts))] == compared(texts, size, percent)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(text, size)) for text in texts]


def test_near_copies_that_do_not_link_are_not_all_compared(corpus, monkeypatch):
    """Copies of one text with five other words each: any two are just too different."""
    compared_pairs, compare = [], shingle_join.compared

    def counting(pairs, *args):
        compared_pairs.append(pairs.count())
        return compare(pairs, *args)

    monkeypatch.setattr(shingle_join, "compared", counting)
    totals = []
    for copies in (150, 600):
        rng = random.Random(copies)
        texts = []
        for i in range(copies):
            words = [f"w{n}" for n in range(200)]
            for place in rng.sample(range(200), 5):
                words[place] = f"x{i}-{place}"
            texts.append(" ".join(words))
        compared_pairs.clear()
        found = shingle_join.components(corpus(texts)).collect()
        assert all(r.component_id == r.doc_id for r in found)
        totals.append(sum(compared_pairs))
    assert totals[0] < 150 * 149 / 2 / 4 and totals[1] < 600 * 599 / 2 / 7


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", 5), (1, "a b c", 6), (None, "a b c", 7), (2, None, 8), (0, "x y z", 9)],
                                 "doc_id long, text string, node int")
    found = [(r.doc_id, r.component_id) for r in shingle_join.components(docs).collect()]
    assert len(found) == 5 and set(found) == {(1, 1), (None, 1), (2, 2), (0, 0)}
    assert sorted(r.node for r in shingle_join.one_of_each(docs.coalesce(1)).collect()) == [5, 8, 9]
    assert shingle_join.components(docs.limit(0)).count() == 0


def test_copies_go_by_row(spark):
    """Repeated and null ids neither save a copy nor cost another text its place."""
    text, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(4, text, 0), (2, text + " end", 1), (2, other, 2), (None, text, 3), (None, other, 4), (None, None, 5), (2, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, component_id int")
    kept = shingle_join.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.component_id for r in kept.collect()) == [1, 2, 5, 6]
    assert shingle_join.one_of_each(docs.limit(0)).count() == 0


def test_unlike_texts_rarely_share_a_signature(corpus):
    rng = random.Random(12)
    texts = [" ".join(str(rng.random()) for _ in range(rng.randint(150, 220))) for _ in range(300)]
    texts += [edited(rng, text, 3) for text in texts[:20]]
    docs = corpus(texts)
    classes = shingle_join.sketches(docs, 5, 80).withColumnRenamed("doc_id", "node")
    members = {r.node for r in shingle_join.shared_signatures(docs, classes, 5, 80).collect()}
    assert {*range(20), *range(300, 320)} <= members and len(members) < 100


def test_parities_never_differ_more_than_the_sets(spark):
    rng = np.random.default_rng(3)
    rows, pairs = [], []
    for i, size in enumerate((1, 5, 60, 64, 65, 130, 900, 1000) * 5):
        whole = rng.integers(0, 2**64, size, np.uint64)
        extra = rng.integers(0, 2**64, size // 4, np.uint64)  # just similar enough: size of size + size / 4
        for node, shingles in ((2 * i, whole), (2 * i + 1, np.concatenate([whole, extra]))):
            rows.append((node, len(shingles), bytearray(shingle_join.parity(shingles))))
        pairs += [(2 * i, 2 * i + 1), (0, 2 * i + 1)] if i else [(0, 1)]
    found = shingle_join.possible(spark.createDataFrame(pairs, "a long, b long"), spark.createDataFrame(
        rows, "node long, n_shingles long, parity binary"), 80).collect()
    found = {tuple(pair) for pair in found}
    assert {pair for pair in pairs if pair[1] == pair[0] + 1} <= found and not any((0, b) in found for b in range(5, 16, 2))


def test_unlike_texts_with_a_common_opening_are_not_compared(corpus, monkeypatch):
    compared_pairs, compare = [], shingle_join.compared

    def counting(pairs, *args):
        compared_pairs.append(pairs.count())
        return compare(pairs, *args)

    monkeypatch.setattr(shingle_join, "compared", counting)
    rng = random.Random(8)
    opening = " ".join(f"w{i}" for i in range(14))
    texts = [f"{opening} {' '.join(str(rng.random()) for _ in range(rng.randint(20, 26)))}" for _ in range(60)]
    texts += [f"{text} end" for text in texts[:5]]
    found = {r.doc_id: r.component_id for r in shingle_join.components(corpus(texts), 5, 80).collect()}
    assert found == {i: i % 60 for i in range(65)} and sum(compared_pairs) == 5


def test_near_copies_take_no_further_passes(corpus, monkeypatch):
    """However many near copies are too different to link, as many tables are written as for unlike texts."""
    written, store = [], shingle_join.stored

    def counting(table, name):
        written.append(name)
        return store(table, name)

    monkeypatch.setattr(shingle_join, "stored", counting)
    rng, passes = random.Random(4), []
    for changes in (100, 6):
        texts = []
        for i in range(80):
            words = [f"w{n}" for n in range(100)]
            for place in rng.sample(range(100), changes):
                words[place] = f"x{i}-{place}"
            texts.append(" ".join(words))
        written.clear()
        found = shingle_join.components(corpus([*texts, f"{texts[0]} end"])).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i % 80 for i in range(81)}
        passes.append(len(written))
    assert passes[0] == passes[1]


@pytest.mark.parametrize("block", [150, 2000, 10**6])
def test_groups_of_any_number_of_blocks(corpus, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(block)
    first = " ".join(f"w{n}" for n in range(60))
    texts = [first]
    for _ in range(70):
        texts.append(edited(rng, rng.choice([first, texts[-1]]), rng.randint(1, 5)))
    found = {r.doc_id: r.component_id for r in shingle_join.components(corpus(texts), 3, 80).collect()}
    assert [found[i] for i in range(len(texts))] == compared(texts, 3, 80)


def test_text_stays_in_place_when_many_copies_go(spark):
    texts = [f"{i % 50} {'word ' * (i % 50)}end" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = shingle_join.one_of_each(docs, 5, 100)
        assert "SortMergeJoin [doc_id" not in kept._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
        assert sorted(r.doc_id for r in kept.collect()) == list(range(50))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
