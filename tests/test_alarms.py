"""Refund matches and gap alarms over streams that arrive in pieces, with a restart between them."""

import datetime as dt
import random

from tarmac.streaming import gaps as G


def day(n: int) -> dt.date:
    return dt.date(2026, 1, 1) + dt.timedelta(n)


def by_the_clock(rows: list, patience: int, end: int) -> list:
    """Alarms of one partition, looked at in every single second."""
    found, opened, reported = [], None, False
    for now in range(end):
        newest = {kind: max(((at, offset) for at, k, offset in rows if k == kind and at <= now), default=(0, None))[1]
                  for kind in ("committed", "target")}
        behind = newest["target"] is not None and newest["target"] > (newest["committed"] or 0)
        if not behind:
            opened, reported = None, False
        elif opened is None:
            opened = now
        if behind and not reported and now - opened >= patience:
            found.append((opened, newest["committed"] or 0, newest["target"]))
            reported = True
    return found


def test_alarms_equal_a_look_at_every_second():
    for seed in range(300):
        rng = random.Random(seed)
        rows = [(rng.randrange(60), rng.choice(["committed", "target"]), rng.randrange(-1, 6)) for _ in range(rng.randrange(12))]
        state, found, known, until = (), [], -1, -1
        while until < 80:
            until += rng.randrange(1, 30)
            partition = G.Partition(7, *state)
            found += partition.alarms([row for row in rows if known < row[0] <= until + 3], until)  # some come early
            state, known = partition.state(), until + 3
        assert found == by_the_clock(rows, 7, until + 1), seed
