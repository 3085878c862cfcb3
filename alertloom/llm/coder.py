"""Compression of token ids by a range coder with mixed predictions.

A block's ids are cut into lanes of equal length that are coded side by side:
at every step each lane codes one id, and all lanes share and teach one model.
The model predicts an id from the two ids before it (order 2), from the one
before it (order 1), and by frequency (order 0). The odds of the three are
mixed by weights that are learnt on the way. The first two orders each name a
guess; the coder says whether it is right, and falls back to frequencies.

All arithmetic is in whole numbers, so any machine can read what another
wrote. A block starts from nothing and ends with a checksum.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

LANES = 4096
BLOCK = 1 << 20  # ids in a block at most
_HEAD = struct.Struct("<4sIIII")  # mark, ids, lanes, distinct ids, length of the digits
_MARK = b"IDC1"
_ODDS = np.array([round(256 * math.log((p + 0.5) / (4095.5 - p))) for p in range(4096)], np.int64)
_CHANCE = np.array([round(65536 / (1 + math.exp(-x / 256))) for x in range(-2200, 2201)], np.int64).clip(64, 65472)


class _Writer:
    """Range coder of many lanes: digits of 16 bits, carries settled at the end."""

    def __init__(self, lanes: int, steps: int) -> None:
        self.low, self.range = np.zeros(lanes, np.int64), np.full(lanes, 1 << 48, np.int64)
        self.digits, self.size = np.zeros((4 * steps + 4, lanes), np.int64), np.zeros(lanes, np.int64)

    def _narrow(self, lane: np.ndarray, start, width, bits: int) -> None:
        unit = self.range[lane] >> bits
        self.low[lane] += unit * start
        self.range[lane] = unit * width
        while len(lane := lane[self.range[lane] < 1 << 32]):
            self.digits[self.size[lane], lane] = self.low[lane] >> 32
            self.size[lane] += 1
            self.low[lane] = (self.low[lane] & 0xFFFFFFFF) << 16
            self.range[lane] <<= 16

    def bit(self, lane: np.ndarray, chance: np.ndarray, hit: np.ndarray) -> np.ndarray:
        self._narrow(lane, np.where(hit, 0, chance), np.where(hit, chance, 65536 - chance), 16)
        return hit

    def symbol(self, lane: np.ndarray, ends: np.ndarray, bits: int, symbol: np.ndarray) -> np.ndarray:
        self._narrow(lane, ends[symbol], ends[symbol + 1] - ends[symbol], bits)
        return symbol

    def finish(self) -> bytes:
        lane = np.arange(len(self.low))
        self.digits[self.size, lane] = (self.low + 0xFFFFFFFF) >> 32
        self.size += 1
        for row in range(int(self.size.max()) - 1, 0, -1):
            self.digits[row - 1] += self.digits[row] >> 16
        used = np.arange(len(self.digits)) < self.size[:, None]
        return self.size.astype("<u4").tobytes() + (self.digits.T & 0xFFFF)[used].astype("<u2").tobytes()


class _Reader:
    """Reads what the writer wrote, through the same calls."""

    def __init__(self, data: bytes, lanes: int) -> None:
        size = np.frombuffer(data, "<u4", lanes).astype(np.int64)
        self.digits = np.r_[np.frombuffer(data, "<u2", offset=4 * lanes).astype(np.int64), 0]
        self.end = np.cumsum(size)
        self.at = self.end - size
        self.code, self.range = np.zeros(lanes, np.int64), np.full(lanes, 1 << 48, np.int64)
        for _ in range(3):
            self._next(np.arange(lanes))

    def _next(self, lane: np.ndarray) -> None:
        at = np.where(self.at[lane] < self.end[lane], self.at[lane], len(self.digits) - 1)  # zeros follow the last digit
        self.code[lane] = self.code[lane] << 16 | self.digits[at]
        self.at[lane] += 1

    def _narrow(self, lane: np.ndarray, unit: np.ndarray, start, width) -> None:
        self.code[lane] -= unit * start
        self.range[lane] = unit * width
        while len(lane := lane[self.range[lane] < 1 << 32]):
            self._next(lane)
            self.range[lane] <<= 16

    def bit(self, lane: np.ndarray, chance: np.ndarray, hit: None) -> np.ndarray:
        unit = self.range[lane] >> 16
        hit = self.code[lane] < unit * chance
        self._narrow(lane, unit, np.where(hit, 0, chance), np.where(hit, chance, 65536 - chance))
        return hit

    def symbol(self, lane: np.ndarray, ends: np.ndarray, bits: int, symbol: None) -> np.ndarray:
        unit = self.range[lane] >> bits
        symbol = np.minimum(np.searchsorted(ends, self.code[lane] // unit, "right") - 1, len(ends) - 2)
        self._narrow(lane, unit, ends[symbol], ends[symbol + 1] - ends[symbol])
        return symbol


class _Guesses:
    """The id that followed each context, how often in a row it did, and how often such guesses are right."""

    def __init__(self, contexts: int) -> None:
        self.id, self.streak = np.zeros(contexts, np.int64), np.zeros(contexts, np.int64)
        self.right, self.made = np.ones(16, np.int64), np.full(16, 4, np.int64)

    def odds(self, context: np.ndarray) -> np.ndarray:
        return _ODDS[(4095 * self.right // self.made)[self.streak[context]]]

    def learn(self, context: np.ndarray, actual: np.ndarray) -> None:
        """Where several lanes share a context, the last one counts."""
        streak, hit = self.streak[context], self.id[context] == actual
        self.made += np.bincount(streak, minlength=16)
        self.right += np.bincount(streak[hit], minlength=16)
        self.id[context] = np.where(hit | (streak > 1), self.id[context], actual)
        self.streak[context] = np.where(hit, np.minimum(streak + 1, 15), streak // 2)


def _code(coder: _Writer | _Reader, ids: np.ndarray | None, lanes: int, steps: int, distinct: int) -> np.ndarray:
    """Run the model over all steps; ``ids`` (steps x lanes) is given when writing and returned in both cases."""
    all_lanes, bits = np.arange(lanes), max(16, distinct.bit_length() + 2)
    two, one, seen = _Guesses(1 << 18), _Guesses(distinct), np.zeros(distinct, np.int64)
    weights = [np.full(3, 26_000, np.int64), np.full(2, 32_000, np.int64)]
    before = last = np.zeros(lanes, np.int64)
    out = np.empty((steps, lanes), np.int64)

    def guess(lane: np.ndarray, value: np.ndarray, inputs: list[np.ndarray], weight: np.ndarray, want) -> np.ndarray:
        odds = np.stack(inputs)
        chance = _CHANCE[((weight[:, None] * odds).sum(axis=0) >> 16).clip(-2200, 2200) + 2200]
        hit = coder.bit(lane, chance, None if want is None else want == value)
        weight += ((hit * 65536 - chance) * odds).sum(axis=1) // max(1, len(lane)) >> 14
        return hit

    for step in range(steps):
        if step < 8 or step % 8 == 0:
            share = 1 + seen * ((1 << bits) - distinct) // max(1, step * lanes)
            ends = np.r_[0, np.cumsum(share)]
            common = _ODDS[4095 * share >> bits]
        want = None if ids is None else ids[step]
        context = (before * 40_503 + last) & (1 << 18) - 1
        first, second = two.id[context], one.id[last]
        agree = one.odds(last)
        actual = first.copy()
        hit = guess(all_lanes, first, [two.odds(context), np.where(first == second, agree, -agree.clip(0)), common[first]], weights[0], want)
        lane = np.flatnonzero(~hit & (first != second))
        if len(lane):
            hit[lane] = guess(lane, second[lane], [agree[lane], common[second[lane]]], weights[1], None if want is None else want[lane])
            actual[lane] = second[lane]
        lane = np.flatnonzero(~hit)
        if len(lane):
            actual[lane] = coder.symbol(lane, ends, bits, None if want is None else want[lane])
        two.learn(context, actual)
        one.learn(last, actual)
        seen += np.bincount(actual, minlength=distinct)
        before, last, out[step] = last, actual, actual
    return out


def compress(ids: np.ndarray) -> bytes:
    """One block of at most ``BLOCK`` ids (unsigned 32-bit)."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not 0 < len(ids) <= BLOCK:
        raise ValueError(f"a block has 1 to {BLOCK} ids")
    known, number = np.unique(ids, return_inverse=True)
    lanes = max(1, min(LANES, len(ids) // 256))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:len(ids)] = number
    coder = _Writer(lanes, steps)
    _code(coder, table.reshape(lanes, steps).T, lanes, steps, len(known))
    names, digits = zlib.compress(np.diff(known, prepend=known[:1] * 0).astype("<u4").tobytes()), coder.finish()
    block = _HEAD.pack(_MARK, len(ids), lanes, len(known), len(digits)) + digits + names
    return block + zlib.crc32(block).to_bytes(4, "little")


def decompress(block: bytes) -> np.ndarray:
    """The ids of a block. Raises ``ValueError`` if it is damaged."""
    if len(block) < _HEAD.size + 4 or zlib.crc32(block[:-4]) != int.from_bytes(block[-4:], "little"):
        raise ValueError("damaged block of ids")
    mark, size, lanes, distinct, length = _HEAD.unpack_from(block)
    if mark != _MARK:
        raise ValueError("not a block of ids")
    known = np.cumsum(np.frombuffer(zlib.decompress(block[_HEAD.size + length:-4]), "<u4"), dtype=np.uint32)
    got = _code(_Reader(block[_HEAD.size:_HEAD.size + length], lanes), None, lanes, -(-size // lanes), distinct)
    return known[got.T.reshape(-1)[:size]].astype("<u4")
