import random

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm import quality_classifier


def test_features_of_each_text_do_not_depend_on_its_neighbours():
    texts = [b"", b"same same word", b"word", " é x\n".encode(), b"", b"abcd"]
    buckets, owners = quality_classifier.features(texts)
    for i, text in enumerate(texts):
        alone, _ = quality_classifier.features([text])
        assert sorted(buckets[owners == i]) == sorted(alone)
    # "abcd": the word, then " ab", "abc", "bcd", "cd " and " abc", "abcd", "bcd "
    assert len(alone) == 8
    assert (buckets[owners == 1] == quality_classifier.BUCKETS).sum() == 1


def test_held_out_accuracy(spark):
    rng = random.Random(5)

    def text(good: bool) -> str:
        parts = ["ing ", "the ", "er ", "on ", "st"] if good else ["ING! ", "THE ", "er# ", "on ", "## "]
        return "".join(rng.choices(parts, k=rng.randint(20, 200)))

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0), "x") for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, 1, "x"), (601, "", None, "x"), (None, "x", 1, "x")],
                                 "doc_id long, text string, label int, score string")
    weights = quality_classifier.fit(docs, docs.where("doc_id < 400").select("doc_id", "label"))
    found = {r.doc_id: r.score for r in quality_classifier.score(docs, weights).collect()}
    assert len(found) == 603 and all(0 <= score <= 1 for score in found.values())
    assert np.mean([(found[i] >= 0.7) == (i % 3 > 0) for i in range(400, 600)]) > 0.95
    assert found[600] == found[601]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    weights = quality_classifier.fit(docs, docs.select("doc_id", F.lit(None).cast("int").alias("label")))
    assert quality_classifier.score(docs, weights).first().score == 0.5
    assert quality_classifier.score(docs.limit(0), weights).count() == 0
