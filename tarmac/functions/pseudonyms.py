"""Tokens in place of personal identifiers: equal ids have equal tokens, and no token tells its id.

A token is the HMAC-SHA256 of an id under a secret, made of Spark's own ``sha2`` so that rows stay in
generated code. The keys that follow from the secret are literals of the query plan: keep plans and event
logs of such jobs as safe as the secret itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.fields import trimmed

#: Bytes that SHA-256 works on at a time.
BLOCK = 64
#: Shorter secrets could be found by trying all of them.
SHORTEST_SECRET = 16


def token(c: Column | str, secret: bytes, kind: str) -> Column:
    """The token of an id, trimmed of spaces and U+00A0; NULL for a blank one.

    Ids of different ``kind`` have different tokens even if their texts are equal.
    """
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret needs at least {SHORTEST_SECRET} bytes")
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    inner, outer = (bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
    text = trimmed(c)
    digest = F.unhex(F.sha2(F.concat(F.lit(inner), F.lit(bytearray(kind.encode() + b"\0")), text.cast("binary")), 256))
    return F.when(F.length(text) > 0, F.sha2(F.concat(F.lit(outer), digest), 256))
