"""Landing-zone operators on small made-up deliveries with odd lines."""

from pyspark.sql import functions as F

from tarmac.operators import landing as L
from tarmac.operators import quality as Q
from tarmac.operators import sales as S
from tarmac.operators.ranking import global_rank, top_k

DETAIL = "2" + "0" * 637
LONG = "2" + "1" * 700

# Made-up listing and lines: a delivery, a copy under another name, an empty delivery, a control file
# and a folder whose only file has a different name.
FILES = [("t/a/a", 10, "2026-01-01 00:00:00"), ("t/b (1)/b (1)", 10, "2026-01-02 00:00:00"),
         ("t/e/e", 0, "2026-01-03 00:00:00"), ("t/a/a.ctl", 3, "2026-01-01 00:00:00"),
         ("t/p/p.tmp", 5, "2026-01-01 00:00:00"), ("t/A/a", 5, "2026-01-01 00:00:00")]
LINES_A = [(1, "1" + "H" * 50), (2, DETAIL), (3, DETAIL), (4, "2short"), (5, ""), (6, "   "), (7, "z lower"),
           (8, "9 subtotal"), (9, LONG), (10, "Z000000003"), (11, "Z12345678 END")]


def _frames(spark):
    files = spark.createDataFrame(FILES, "path string, bytes long, modified_at string").withColumn(
        "modified_at", F.to_timestamp("modified_at"))
    rows = [("t/a/a", n, v) for n, v in LINES_A] + [("t/b (1)/b (1)", n, v) for n, v in LINES_A]
    rows += [("t/a/a.ctl", 1, "CTL"), ("t/p/p.tmp", 1, DETAIL), ("t/A/a", 1, DETAIL)]
    lines = spark.createDataFrame(rows, "source string, line_number long, value string")
    return files, lines


def test_deliveries_and_lines(spark):
    files, lines = _frames(spark)
    assert sorted(r.source for r in L.deliveries(files).collect()) == ["t/a/a", "t/b (1)/b (1)", "t/e/e"]
    dl = L.delivery_lines(lines, files)
    assert dl.where("source = 't/p/p.tmp' or source = 't/A/a'").count() == 0
    assert dl.count() == 2 * len(LINES_A)


def test_line_kinds_quarantine_and_dropped(spark):
    files, lines = _frames(spark)
    dl = L.delivery_lines(lines, files)
    kinds = {r.source: r for r in L.line_kind_counts(dl, L.deliveries(files)).collect()}
    a = kinds["t/a/a"]
    assert (a.lines, a.header, a.details, a.short_details, a.long_details, a.trailers, a.dropped) == (11, 1, 3, 1, 1, 2, 4)
    assert kinds["t/e/e"].lines == 0
    q = sorted((r.line_number, r.kind, r.length) for r in L.quarantined_lines(dl).where("source = 't/a/a'").collect())
    assert q == [(4, "detail", 6)]
    dropped = {r.line_number: r.reason for r in L.dropped_lines(dl).where("source = 't/a/a'").collect()}
    assert dropped == {5: "empty", 6: "blank", 7: "other", 8: "other"}


def test_trailer_reconciliation_and_duplicates(spark):
    files, lines = _frames(spark)
    dl = L.delivery_lines(lines, files)
    rec = {r.source: (r.detail_lines, r.trailers, r.trailer_count, r.status)
           for r in Q.trailer_count_reconciliation(dl).collect()}
    assert rec["t/a/a"] == (4, 2, None, "many_trailers")
    dups = [(r.first_line_number, r.occurrences, r.line_numbers) for r in
            Q.duplicate_detail_lines(dl).where("source = 't/a/a'").collect()]
    assert dups == [(2, 2, [2, 3])]
    red = sorted((r.source, r.group_first, r.copies) for r in Q.redelivered_files(dl).collect())
    assert red == [("t/a/a", "t/a/a", 2), ("t/b (1)/b (1)", "t/a/a", 2)]


def test_guid_is_stable_per_run_and_distinct_per_delivery(spark):
    files, _ = _frames(spark)
    d = L.deliveries(files)
    one = {r.source: r.g for r in d.select("source", L.guid("run-1").alias("g")).collect()}
    again = {r.source: r.g for r in d.select("source", L.guid("run-1").alias("g")).collect()}
    other = {r.source: r.g for r in d.select("source", L.guid("run-2").alias("g")).collect()}
    assert one == again and len(set(one.values())) == len(one)
    assert all(one[s] != other[s] for s in one)
    assert all(len(g) == 36 and [len(p) for p in g.split("-")] == [8, 4, 4, 4, 12] for g in one.values())


def test_top_k_and_global_rank_match_brute_force(spark):
    rows = [("c1" if i % 3 else "c2", f"r{i % 17:02d}", i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, r string, v int")
    got = sorted((r.g, r.rank, r.r) for r in top_k(df.groupBy("g", "r").agg(F.sum("v").alias("s")), ["g"],
                                                   [F.col("s").desc(), F.col("r")], 3, spread=4).collect())
    sums = {}
    for g, r, v in rows:
        sums[(g, r)] = sums.get((g, r), 0) + v
    expected = []
    for g in ("c1", "c2"):
        ranked = sorted(((-s, r) for (gg, r), s in sums.items() if gg == g))[:3]
        expected += [(g, i + 1, r) for i, (_, r) in enumerate(ranked)]
    assert got == sorted(expected)
    amounts = spark.createDataFrame([(f"a{i}", float(i % 7)) for i in range(50)], "k string, amount double")
    dense = {r.k: r.rank for r in global_rank(amounts, [F.col("amount").desc()], dense_on=["amount"], partitions=3).collect()}
    assert all(dense[f"a{i}"] == 7 - (i % 7) for i in range(50))


def test_stratified_sample_is_exact_size_and_repeatable(spark, tables):
    from tarmac.plans import landing_reports as LR
    d = LR.details(spark, tables)
    sample = S.stratified_sample(d, k=5, seed=3)
    rows = sample.collect()
    per = {}
    for r in rows:
        per[r.carrier] = per.get(r.carrier, 0) + 1
    sizes = {r.carrier: r.n for r in d.groupBy(S.code("TICKETING_CARRIER_VALIDATING_SUPP_CODE").alias("carrier"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per == {c: min(5, n) for c, n in sizes.items()}
    assert len({(r.source, r.line_number) for r in rows}) == len(rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, S.stratified_sample(d, k=5, seed=3).collect()))
