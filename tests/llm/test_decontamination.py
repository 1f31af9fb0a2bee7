import random

from tarmac.llm import decontamination


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def holds(text: str | None, item: str) -> bool:
    """Whether a text holds most shingles of an item, or all words of a short one in a row."""
    if len(item.split()) < 5:
        return f" {item.lower()} " in f" {' '.join((text or '').lower().split())} "
    return len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))


def test_pairs_equal_a_comparison_of_all(corpus, spark, monkeypatch):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    items = [None, "", "one two", "a b c d e"] + [" ".join(rng.choices(words, k=n)) for n in (5, 6, 9, 16, 40, 60, 300)]
    items.append(items[-2])
    texts = [None, "", "ONE two", "one two three", "x a b c d e y"]
    for length in (3, 60, 800, 20_000):
        for item in items[4:]:
            part = item.split()
            for _ in range(3):  # whole, cut short, and with a changed word
                text = rng.choices(words, k=length)
                text[rng.randrange(length):0] = part
                texts.append(" ".join(text))
                part = part[:rng.randint(len(part) * 7 // 10, len(part))]
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if item and holds(text, item)}
    assert {(2, 2), (3, 2)} <= expected
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    for block in (decontamination.BLOCK_CHARS, 1000):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = decontamination.held_items(corpus(texts), table).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    kept = {r.doc_id for r in decontamination.without_leaks(corpus(texts), table).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in expected}


def test_empty_tables(corpus, spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.held_items(corpus(["a b c d e f"]), none).count() == 0
    assert decontamination.held_items(corpus(["a"]).limit(0), none).count() == 0


def test_only_rows_that_hold_an_item_go(spark):
    item, other = "a b c d e f g", "some clean text of more than five words"
    rows = [(1, item, 5), (1, other, 6), (None, f"x {item}", 7), (None, other, 8), (2, None, 9), (2, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shared int")
    table = spark.createDataFrame([(1, item)], "item_id int, text string")
    kept = decontamination.without_leaks(docs, table)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[1:2] + rows[3:])) and kept.columns == docs.columns
