"""Quality rules: plain counts of a text's faults, then its likeness to trusted documents.

Texts are cut into tokens, runs of letters and digits or runs of other signs. Tokens and pairs of
neighbouring tokens are hashed into buckets. Two multinomials over the buckets are counted in one
pass, one from the trusted documents and one from the whole corpus. A document's verdict is the mean
over its n-grams of the log ratio between the two, held against a fixed threshold.

All work is done by column expressions and aggregations, and only bucket counts are shuffled. A null
text has no words and fails the rules. Ids may repeat or be null, as each row is judged by itself.
``keep`` passes other columns on, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import documents
from tarmac.session import stored

WORD = r"[^\x20\x09-\x0D]+"
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
#: What plain prose has nowhere: markup signs, or a run of capitals.
NOT_PROSE = r"[#*$%&|<>]|\p{Lu}{4}"
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Hash buckets of the n-gram multinomials.
BUCKETS = 16_384
#: Part of the trusted multinomial in its mixture with that of the whole corpus.
TRUSTED_PART = 0.9
#: Least mean log-likelihood ratio per n-gram that is kept.
THRESHOLD = -0.25


def word_counts(docs: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (long).

    ``word_chars`` counts the characters of all words, ``n_symbols`` those that markup is made of,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the words
    in any window of eight words that stands in the text twice or more. ``docs`` needs ``text``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    counted = docs.withColumns({"_text": text, "_words": F.regexp_extract_all(text, F.lit(WORD), 0), "_lines": lines})
    counted = counted.withColumn("_windows", F.transform("_words", lambda word: F.xxhash64(word)))
    for joined in (1, 2, 4):  # hashes of two, four and then eight words
        counted = counted.withColumn("_windows", _joined_hashes("_windows", joined))
    counted = counted.withColumn("_windows", F.slice(
        "_windows", 1, F.greatest(F.lit(0), F.size("_words") - (WINDOW - 1))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_ordered", F.when(repeats, F.array_sort(
        F.transform("_windows", lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("start"))))))
    return counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(_covered_words("_ordered"), F.lit(0)).cast("long"),
    }).drop("_text", "_words", "_lines", "_windows", "_ordered")


def _covered_words(ordered: str) -> Column:
    """Words in windows that occur more than once, from a column of (hash, start) in order.

    Equal windows are neighbours there. Each repeated window adds the words up to the start of the
    next repeated one, eight at most.
    """
    def repeated(window: Column, i: Column) -> Column:
        return (F.get(ordered, i - 1)["hash"].eqNullSafe(window["hash"])
                | F.get(ordered, i + 1)["hash"].eqNullSafe(window["hash"]))

    starts = F.array_sort(F.transform(F.filter(ordered, repeated), lambda window: window["start"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda sofar, start: F.struct((sofar["words"] + F.least(F.lit(WINDOW), start - sofar["last"])).alias("words"),
                                      start.alias("last")),
        lambda sofar: sofar["words"])


def _joined_hashes(hashes: str, apart: int) -> Column:
    """Each hash joined with the one ``apart`` places on; those near the end have no partner."""
    return F.zip_with(hashes, F.slice(hashes, apart + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def with_ngrams(docs: DataFrame) -> DataFrame:
    """Adds ``_ngrams``: the hash of every token of ``text`` and of every token with its successor."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokens = docs.withColumn("_tokens", F.transform(F.regexp_extract_all(text, F.lit(TOKEN), 0),
                                                    lambda token: F.xxhash64(token)))
    pairs = F.slice(_joined_hashes("_tokens", 1), 1, F.greatest(F.lit(0), F.size("_tokens") - 1))
    return tokens.withColumn("_ngrams", F.concat("_tokens", pairs)).drop("_tokens")


def plain_prose(text: Column) -> Column:
    """Whether a text can be trusted to be prose: no markup signs and no word in capitals."""
    return ~F.rlike(text, F.lit(NOT_PROSE))


def log_ratios(corpus: DataFrame, trusted: Column) -> DataFrame:
    """One row with ``ratios``: for each bucket, the log of its share in trusted texts over that in all texts.

    The trusted share is mixed with a little of the share in all texts, so that an n-gram unseen in
    trusted texts counts against a document by a fixed amount at most, at any size of the corpus.
    """
    # The plain explode() would have Spark compute the n-grams once more, to filter out empty texts.
    counts = (with_ngrams(corpus.select("text", trusted.alias("good")))
              .select("good", F.explode_outer("_ngrams").alias("ngram"))
              .groupBy(F.pmod("ngram", F.lit(BUCKETS)).cast("int").alias("bucket"))
              .agg(F.count("*").alias("all"), F.count_if("good").alias("good")))
    buckets = corpus.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    table = buckets.join(counts, "bucket", "left").na.fill(0)
    rows = F.array_sort(F.collect_list(F.struct("bucket", "good", "all")))
    totals = table.agg(rows.alias("rows"), F.sum("good").alias("goods"), F.sum("all").alias("alls"))

    def log_ratio(row: Column) -> Column:
        ratio = (row["good"] / F.col("goods")) / (row["all"] / F.col("alls"))
        return F.when((row["all"] > 0) & (F.col("goods") > 0),
                      F.log(TRUSTED_PART * ratio + (1 - TRUSTED_PART))).otherwise(0.0)

    return totals.select(F.transform("rows", log_ratio).alias("ratios"))


def judge(docs: DataFrame, trusted: Column | None = None) -> DataFrame:
    """Adds the counts of ``word_counts``, ``base_failed``, ``likeness`` and ``kept`` to every document.

    ``trusted`` says which documents are known to be good, by default those in plain prose. If there are
    none, and for a text without words, likeness is 0. A document that fails the plain rules is never kept.
    """
    trusted = plain_prose(F.col("text")) if trusted is None else trusted
    judged = with_ngrams(word_counts(docs)).withColumn("_ratios", log_ratios(docs, trusted).scalar())
    total = F.aggregate("_ngrams", F.lit(0.0), lambda sofar, ngram: sofar + F.get(
        "_ratios", F.pmod(ngram, F.lit(BUCKETS)).cast("int")))
    return (judged.withColumn("likeness", F.when(F.size("_ngrams") > 0, total / F.size("_ngrams")).otherwise(0.0))
            .withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS)
                        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= THRESHOLD)).drop("_ngrams", "_ratios"))


def keep(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` that pass."""
    whole = docs.select("text", F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("_row"))
    # Written before the filter: Spark moves a filter down to the scan and computes all that it needs there again,
    # which for nested columns like these is very many times.
    return stored(judge(whole).select("_row", "kept"), "judged").where("kept").select("_row.*")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, written once, so that filters on them don't repeat the work."""
    return stored(judge(documents.read(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "likeness"), "verdicts")
