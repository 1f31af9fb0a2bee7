"""Events restored from text archives against the messages that were archived. All messages are made up."""

import json
from collections import Counter

from test_events import GOOD, messages

from tarmac.operators import events as E
from tarmac.operators.messages import as_text
from tarmac.plans.event_restore import whole_values
from tarmac.sources import tables as T


def test_lines_of_one_object_are_joined():
    event = json.dumps(GOOD)
    broken = event.replace("SALE", "SA\n\nno quotes }\nLE").replace(", ", ",\n")
    values = ["", event, "x", broken, event[:20], event, event[:-1], "{", broken, '{"a": "never closed', "x", "", event]
    assert list(whole_values("\n".join(values).split("\n"))) == values
    deep = ['{"a":' + "[" * 100_000, '{"a":' + "9" * 10_000 + "}", event]
    assert list(whole_values(deep)) == deep
    assert list(whole_values([])) == []


def expected(log) -> Counter:
    """Copies of each readable message, by its text without outer line breaks."""
    rows = E.decoded(log.where("value is not null").select(as_text("value").alias("value"))).where("readable").collect()
    texts = Counter(r.value.strip("\r\n") for r in rows)
    events = {r.value.strip("\r\n"): tuple(r[name] for name in E.EVENT) for r in rows}
    return Counter((events[text], n) for text, n in texts.items())
