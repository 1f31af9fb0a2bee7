"""Blockwise order-dependent operators against brute force, with tiny blocks to cross block edges."""

import random

from pyspark.sql import functions as F

from tarmac.operators import messages as M
from tarmac.operators.sequence import running_max, with_previous


def _rows(seed=7, n=300):
    rnd = random.Random(seed)
    rows = []
    for part in range(3):
        offset = rnd.randint(0, 5)
        for _ in range(n // 3):
            offset += rnd.choice([1, 1, 1, 2, 5])
            rows.append(("t", part, offset, rnd.choice([None, 1, 2, 3, 50]), rnd.randint(0, 1000)))
    return rows


def test_with_previous_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v int, w int")
    got = {(r.partition, r.offset): (r.prev_offset, r.prev_v) for r in
           with_previous(df, ["topic", "partition"], "offset", ["v"], width=7).collect()}
    expected = {}
    for part in range(3):
        mine = sorted((o, v) for _, p, o, v, _ in rows if p == part)
        for i, (o, v) in enumerate(mine):
            expected[(part, o)] = (mine[i - 1][0], mine[i - 1][1]) if i else (None, None)
    assert got == expected


def test_running_max_matches_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v int, w int")
    for include in (False, True):
        got = {(r.partition, r.offset): r.m for r in
               running_max(df, ["topic", "partition"], "offset", "v", "m", include_current=include, width=5).collect()}
        for part in range(3):
            mine = sorted((o, v) for _, p, o, v, _ in rows if p == part)
            for i, (o, _) in enumerate(mine):
                seen = [v for _, v in mine[: i + 1 if include else i] if v is not None]
                assert got[(part, o)] == (max(seen) if seen else None)


def test_log_reports_independent_of_block_width(spark, tables):
    log = spark.read.parquet(f"{tables}/message_log.parquet")
    for fn in (M.offset_gaps, M.late_messages, M.duplicate_messages):
        wide = sorted(tuple(r) for r in fn(log).collect())
        narrow = sorted(tuple(r) for r in fn(log, width=13).collect())
        assert wide == narrow and len(wide) > 0


def test_duplicate_runs_on_made_up_messages(spark):
    # Made-up retries: offsets 2 and 3 repeat offset 1; offset 6 repeats 5 across a gap; NULL keys match.
    rows = [("t", 0, 1, b"k", b"a"), ("t", 0, 2, b"k", b"a"), ("t", 0, 3, b"k", b"a"), ("t", 0, 4, b"k", b"b"),
            ("t", 0, 5, None, b"c"), ("t", 0, 8, None, b"c"), ("t", 0, 9, None, None), ("t", 0, 10, None, None)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    got = sorted((r.offset, r.first_offset) for r in M.duplicate_messages(df, width=2).collect())
    assert got == [(2, 1), (3, 1), (8, 5)]
    gaps = [(r.gap_start, r.gap_end, r.missing) for r in M.offset_gaps(df, width=2).collect()]
    assert gaps == [(6, 7, 2)]


def test_range_counts_match_brute_force(spark):
    from tarmac.operators.sequence import range_counts
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v int, w int")
    rnd = random.Random(5)
    ranges = {("t", p, lo, lo + rnd.choice([-3, 0, 1, 4, 17, 60])) for p in range(4) for lo in rnd.sample(range(0, 400), 12)}
    r = spark.createDataFrame(sorted(ranges), "topic string, partition int, lo long, hi long")
    got = {(x.partition, x.lo, x.hi): x.n for x in
           range_counts(df, r, ["topic", "partition"], "offset", "lo", "hi", "n", width=7).collect()}
    expected = {(p, lo, hi): sum(1 for _, q, o, _, _ in rows if q == p and lo <= o < hi) for _, p, lo, hi in ranges}
    assert got == expected
