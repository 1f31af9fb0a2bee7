"""Compressing sequences of token ids with an adaptive, context-mixing range coder.

A sequence is cut into blocks. Each block is coded by itself, from an empty model, and carries its own
checksum, so a damaged one is found and leaves the others readable. The model of a block predicts the
next id three times: as the one that last followed the two ids before it (order 2), the one that last
followed the id before it (order 1), and the one that leads the vote over all ids so far (order 0).
Their shares of the probability follow how often each has been right lately, and shares of equal
predictions add up. What is left goes to all ids by a fixed distribution that favours low ids, since
byte-pair vocabularies number frequent tokens first.

All blocks of a sequence are coded side by side, one id of each at a step, as numpy vectors.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a block.
BLOCK_IDS = 1024
#: Blocks coded side by side, at most.
LANES = 4096
#: Ids must be below this.
ID_LIMIT = 2**16
#: Slots of a block's order-1 and order-2 tables.
SLOTS = 1024
#: Probabilities are parts of 2**SHARE_BITS between predictions, and of 2**ID_BITS between ids.
SHARE_BITS, ID_BITS = 6, 18
#: The range holds 32 to 56 bits; three bytes leave it at a time.
DIGIT_BITS, LEAST_RANGE = 24, 2**32


def _id_shares() -> np.ndarray:
    """Where each id's part of 2**ID_BITS starts, and the end: shares fall with the id, none is empty."""
    weights = 1 / (np.arange(ID_LIMIT) + 200.0)
    bounds = np.rint(np.cumsum(weights) / weights.sum() * (2**ID_BITS - ID_LIMIT)).astype(np.int64)
    return np.concatenate(([0], bounds + np.arange(1, ID_LIMIT + 1)))


ID_BOUNDS = _id_shares()
ID_OF_PLACE = np.repeat(np.arange(ID_LIMIT, dtype=np.int32), np.diff(ID_BOUNDS))


class Predictor:
    """The models of many blocks; ``predict`` and ``learn`` are called in turn for each id."""

    def __init__(self, lanes: int):
        self._tables = [np.zeros(lanes * SLOTS, np.uint16) for _ in range(2)]
        self._starts = np.arange(lanes, dtype=np.int32) * SLOTS
        self._last = np.zeros(lanes, np.int32)
        self._context = np.zeros(lanes, np.int32)
        self._lead = np.zeros(lanes, np.int32)
        self._right = np.full((3, lanes), 2**12, np.int32)  # of 2**16, how often each prediction is right
        #: The ids predicted by orders 2, 1 and 0; a decoder puts the id of the fixed distribution in the last row.
        self.ids = np.zeros((4, lanes), np.int32)
        #: Where the share of each prediction starts, then that of all ids, and the end.
        self.edges = np.zeros((5, lanes), np.int32)
        self.edges[4] = 2**SHARE_BITS

    def predict(self) -> None:
        """Sets ``ids`` and ``edges`` for the next id."""
        self._slots = self._starts + (self._context & SLOTS - 1), self._starts + (self._last * 40503 >> 5 & SLOTS - 1)
        for order, (table, slots) in enumerate(zip(self._tables, self._slots)):
            self.ids[order] = table[slots]
        parts = (self._right * 19 >> 16) + 1  # up to 19 each, so something is left for the other ids
        both = parts[0] + parts[1]
        self.edges[1] = np.where(self.ids[0] == self.ids[1], both, parts[0])
        self.edges[2] = both
        self.edges[3] = both + parts[2]

    def learn(self, ids: np.ndarray) -> None:
        """Takes in the next id of every block."""
        right = self.ids[:3] == ids
        self._right += (right * np.int32(2**16) - self._right) >> 5
        for table, slots in zip(self._tables, self._slots):
            table[slots] = ids
        self._lead += right[2] * np.int32(2) - np.int32(1)
        self.ids[2] = np.where(self._lead < 0, ids, self.ids[2])
        self._lead = np.abs(self._lead)
        self._context = self._last * 31421 + ids * 6927 >> 3
        self._last = ids


def encode(ids: np.ndarray) -> bytes:
    """A sequence of ids as blocks: their number of ids, sizes and checksums, then their contents."""
    if len(ids) and int(ids.max()) >= ID_LIMIT:
        raise ValueError(f"ids must be below {ID_LIMIT}")
    blocks, sizes = [], []
    step = BLOCK_IDS * LANES
    for start in range(0, len(ids), step):
        for content in _encode_lanes(ids[start:start + step]):
            blocks.append(content)
            sizes.append(len(content))
    sums = [zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].astype("<u2").tobytes()) for i in range(len(blocks))]
    head = np.array([len(ids), *sizes, *sums], "<u4").tobytes()
    return head + b"".join(blocks)


def decode(data: bytes) -> np.ndarray:
    """The ids that ``encode`` was given; a damaged block raises an error that names it."""
    length = int(np.frombuffer(data, "<u4", 1)[0])
    count = -(-length // BLOCK_IDS)
    sizes, sums = np.frombuffer(data, "<u4", 2 * count, 4).reshape(2, count).astype(np.int64)
    starts = 4 + 8 * count + np.cumsum(np.append(0, sizes))
    found = [np.zeros(0, np.uint16)]
    for first in range(0, count, LANES):
        contents = [data[a:b] for a, b in zip(starts[first:first + LANES], starts[first + 1:])]
        found.append(_decode_lanes(contents, length - first * BLOCK_IDS))
    ids = np.concatenate(found)
    for i, expected in enumerate(sums):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].tobytes()) != expected:
            raise ValueError(f"block {i} is damaged")
    return ids


def _interval(ids: np.ndarray, row: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each id's part of the whole probability, 2**(SHARE_BITS + ID_BITS).

    ``row`` says which prediction the id has its part from, 3 being the fixed distribution.
    """
    lanes = np.arange(len(ids))
    at = row * len(ids) + lanes
    flat = edges.ravel()
    before = flat[at].astype(np.int64)
    share = flat[at + len(ids)] - before
    fixed = row == 3
    lowest = ID_BOUNDS[ids] * fixed
    above = np.where(fixed, ID_BOUNDS[ids + 1], 2**ID_BITS)
    return (before << ID_BITS) + share * lowest, share * (above - lowest)


def _encode_lanes(ids: np.ndarray) -> list[bytes]:
    steps = min(len(ids), BLOCK_IDS)
    lanes = -(-len(ids) // steps)
    last = len(ids) - (lanes - 1) * steps  # the last block may be shorter; its lane goes on, unused
    table = np.ascontiguousarray(np.pad(ids.astype(np.int32), (0, lanes * steps - len(ids))).reshape(lanes, steps).T)
    model = Predictor(lanes)
    low, width = np.zeros(lanes, np.int64), np.full(lanes, LEAST_RANGE << DIGIT_BITS - 1)
    digits = np.zeros((steps + 3, lanes), np.uint32)
    used = np.zeros(lanes, np.int64)
    for step, own in enumerate(table):
        if step == last:
            end = used[-1], low[-1]
        model.predict()
        hits = model.ids[:3] == own
        row = np.where(hits[0], 0, np.where(hits[1], 1, np.where(hits[2], 2, 3)))
        start, size = _interval(own, row, model.edges)
        part = width >> (SHARE_BITS + ID_BITS)
        low += part * start
        width = part * size
        small = np.flatnonzero(width < LEAST_RANGE)
        digits[used[small], small] = low[small] >> 32
        used[small] += 1
        low[small] = (low[small] & 0xFFFFFFFF) << DIGIT_BITS
        width[small] <<= DIGIT_BITS
        model.learn(own)
    if last < steps:
        used[-1], low[-1] = end
        digits[used[-1]:, -1] = 0
    for _ in range(3):  # all that is left of the low end
        digits[used, np.arange(lanes)] = low >> 32
        used += 1
        low = (low & 0xFFFFFFFF) << DIGIT_BITS
    for i in range(len(digits) - 1, 0, -1):  # a digit may have been raised past three bytes after it left
        digits[i - 1] += digits[i] >> DIGIT_BITS
        digits[i] &= 2**DIGIT_BITS - 1
    octets = np.ascontiguousarray(digits.T).astype(">u4").view(np.uint8).reshape(lanes, -1, 4)[:, :, 1:]
    return [octets[lane, :count].tobytes().rstrip(b"\0") for lane, count in enumerate(used)]


def _decode_lanes(contents: list[bytes], length: int) -> np.ndarray:
    lanes, steps = len(contents), min(length, BLOCK_IDS)
    size = max(7 + 3 * (steps + 1), *map(len, contents))
    octets = np.frombuffer(b"".join(c.ljust(size, b"\0") for c in contents), np.uint8).reshape(lanes, size).T
    # How far the coded number lies above the low end of the range; at first that is its first seven bytes.
    above = sum(octets[i].astype(np.int64) << 48 - 8 * i for i in range(7))
    octets = octets[7:7 + 3 * (steps + 1)].astype(np.uint32)
    digits = (octets[::3] << 16) + (octets[1::3] << 8) + octets[2::3]
    model = Predictor(lanes)
    width, used = np.full(lanes, LEAST_RANGE << DIGIT_BITS - 1), np.zeros(lanes, np.int64)
    table = np.zeros((steps, lanes), np.uint16)
    for step in range(steps):
        model.predict()
        part = width >> (SHARE_BITS + ID_BITS)
        place = np.minimum(above // part, 2**(SHARE_BITS + ID_BITS) - 1)
        row = (place >> ID_BITS >= model.edges[1:4]).sum(axis=0)
        beyond = np.maximum(0, place - (model.edges[3].astype(np.int64) << ID_BITS))
        model.ids[3] = ID_OF_PLACE[beyond // (2**SHARE_BITS - model.edges[3])]
        own = model.ids.ravel()[row * lanes + np.arange(lanes)]
        start, size = _interval(own, row, model.edges)
        above -= part * start
        width = part * size
        small = np.flatnonzero(width < LEAST_RANGE)
        above[small] = (above[small] << DIGIT_BITS) + digits[used[small], small]
        width[small] <<= DIGIT_BITS
        used[small] += 1
        table[step] = own
        model.learn(own)
    return table.T.ravel()[:length]
