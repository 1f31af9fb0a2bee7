import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tarmac.llm import quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text: str) -> tuple:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_a_plain_count(corpus):
    rng = random.Random(3)
    texts = [None, "", " \n\n ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "é ü #|\x1cx\n é ü",
             "same line\nsame line\n\n\nsame line", "w " * 5000]
    texts += ["".join(rng.choices("ab \n#é", k=rng.randint(1, 200))) for _ in range(300)]
    counted = {r.doc_id: r for r in quality_rules.word_counts(corpus(texts)).collect()}
    for i, text in enumerate(texts):
        r = counted[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text or ""), text


def test_verdicts(corpus, spark):
    rng = random.Random(4)
    nouns, marks = "river stone cloud bridge garden lamp winter market".split(), "@@ ## || ~~ ^^".split()
    good = [" ".join(f"the {rng.choice(nouns)}" for _ in range(rng.randint(20, 60))) for _ in range(60)]
    junk = [" ".join(f"{rng.choice(nouns)} {rng.choice(marks)}" for _ in range(rng.randint(20, 60))) for _ in range(20)]
    docs = corpus([*good, *junk, None, "too short", "again and again we say so " * 30])
    judged = {r.doc_id: r for r in quality_rules.judge(docs, F.col("doc_id") < 30).collect()}
    assert all(judged[i].kept for i in range(60) if not judged[i].base_failed)
    assert not any(judged[i].kept for i in range(60, 83))
    assert all(judged[i].base_failed for i in range(80, 83))
    assert docs.columns == ["doc_id", "text"]
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.judge(nothing).count() == 0
    assert {r.likeness for r in quality_rules.judge(docs, F.lit(False)).collect()} == {0.0}
