"""Strict decoding of ticket events, and the audit of archives by the number of copies."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tarmac.operators import events as E
from tarmac.plans import event_jobs
from tarmac.sources import tables as T

GOOD = {"evt": "SALE", "tkt": "0012", "cpn": 3, "carrier": "XX", "agency": "7", "amt": "-12.5", "cur": "EUR",
        "at": "2026-03-12T10:21:56Z"}


def changed(**fields) -> bytes:
    return json.dumps(GOOD | fields, ensure_ascii=False).encode()


def without(name: str) -> bytes:
    return json.dumps({k: v for k, v in GOOD.items() if k != name}).encode()


TEXT = json.dumps(GOOD)
READABLE = [TEXT.encode(), changed(other=None, more=[1, {"evt": 5}]), changed(evt="", tkt=" é "), changed(amt="1234567890123456.78"),
            f" \n{TEXT}\r\n ".encode(), TEXT.replace("SALE", "SA\nLE").encode(), TEXT.replace(", ", ",\n\t").encode(),
            changed(evt='"}, 7] [{"'), changed(cpn=-(2**31))]
UNREADABLE = [b"", b"null", b"[]", b"x", TEXT.encode()[:-1], f"{TEXT} x".encode(), f"{TEXT}{TEXT}".encode(), f"{TEXT},{TEXT}".encode(),
              f"[{TEXT}]".encode(), f"{TEXT}] [{TEXT}".encode(), TEXT.replace('"', "'").encode(), TEXT.replace("SALE", "SA\tLE").encode(),
              TEXT.replace("SALE", "SA").encode().replace(b"SA", b"S\xff"), TEXT.replace('"evt"', '"EVT"').encode(),
              *[without(name) for name in GOOD], *[changed(**{name: None}) for name in GOOD],
              *[changed(**{name: 5}) for name in GOOD if name != "cpn"],
              changed(cpn="3"), changed(cpn=3.5), changed(cpn=2**31), changed(cpn=True), changed(cpn=10**30),
              *[changed(amt=amt) for amt in ("", "1.", ".5", "1.234", "+1", "1e3", "12345678901234567", "1\n")],
              *[changed(at=at) for at in ("2026-02-30T10:21:56Z", "2026-03-12T24:21:56Z", "2026-03-12 10:21:56Z", "2026-03-12T10:21:56",
                                          "2026-03-12T10:21:56+01:00", "2026-03-12T10:21:56Z\n")]]


def messages(spark, values):
    rows = [(None, value, "t", 0, offset, dt.datetime(2026, 3, 1), 0) for offset, value in enumerate(values)]
    return spark.createDataFrame(rows, T.SCHEMAS[T.MESSAGE_LOG])


def test_only_whole_and_typed_events_are_readable(spark):
    rows = E.decoded(messages(spark, READABLE + UNREADABLE)).orderBy("offset").collect()
    assert [r.value for r in rows if not r.readable] == UNREADABLE
    assert all(r[name] is None for r in rows[len(READABLE):] for name in E.EVENT)
    first = rows[0]
    assert [first[name] for name in list(E.EVENT)[:-1]] == ["SALE", "0012", 3, "XX", "7", Decimal("-12.50"), "EUR"]
    assert first.event_time.timestamp() == dt.datetime(2026, 3, 12, 10, 21, 56, tzinfo=dt.timezone.utc).timestamp()
    assert rows[5].event == "SA\nLE" and rows[2].ticket == " é "


def test_each_message_is_loaded_or_set_aside_once(spark, scratch):
    log = messages(spark, [READABLE[0], READABLE[0], None, b"x", b"x", READABLE[0]])
    event_jobs.load_events(log, scratch + "/out")
    read = {name: sorted(r.offset for r in spark.read.parquet(f"{scratch}/out/{name}").collect())
            for name in (event_jobs.EVENTS, event_jobs.QUARANTINE)}
    assert read == {event_jobs.EVENTS: [0, 5], event_jobs.QUARANTINE: [3]}


def test_events_of_the_log_equal_plain_json(spark, tables):
    def plain(value: bytes):
        try:
            found = json.loads(value.decode(), strict=False)
            return (found["evt"], found["tkt"], found["cpn"], Decimal(found["amt"])) if isinstance(found, dict) else None
        except (ValueError, KeyError):
            return None
    log = E.first_copies(T.message_log(spark, tables)).collect()
    expected = {(r.topic, r.partition, r.offset): plain(bytes(r.value)) for r in log}
    got = {(r.topic, r.partition, r.offset): (r.event, r.ticket, r.coupon, r.amount)
           for r in event_jobs.ticket_event_load(spark, tables).collect()}
    assert got == {key: event for key, event in expected.items() if event} and len(got) < len(log)
