"""The whole pipeline on documents whose fate is known. All personal data is made up for the test."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm.trie_bpe import tokenizer_path


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("na", "ri", "tu", "pe", "vo", "da")]

    def prose(length: int) -> str:
        return " ".join(rng.choices(words, k=length))

    item, clean = prose(20), [prose(60) for _ in range(12)]
    copied = prose(300)
    edited = copied.split()
    edited[60:241:60] = ["edited"] * 4  # 276 of 316 shingles shared, a similarity of 0.87
    texts = [*clean, copied, copied, copied + " end", f"{prose(40)} {item} {prose(40)}", "too short", None, "",
             " ".join(f"{word}### |" for word in prose(60).split()), f"{prose(40)} ann@site.example {prose(30)}",
             " ".join(edited)]
    rows = [(i, text, None, "s", None if text is None else len(text), i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/{n}")
        kept = spark.read.parquet(f"{scratch}/{n}")
        left.append({r.doc_id for r in kept.collect()})
    assert left == [{*range(16), 20, 21}, {*range(13), 15, 20}, {*range(13), 20}, {*range(13), 20}]
    final = {r.doc_id: r for r in kept.collect()}
    assert "<EMAIL>" in final[20].text and "ann" not in final[20].text and final[20].n_chars == len(final[20].text)
    assert all(final[i].text == clean[i] for i in range(12))

    ids = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, scratch).collect()}
    library = Tokenizer.from_file(tokenizer_path())
    assert ids == {i: library.encode(r.text, add_special_tokens=False).ids for i, r in final.items()}
