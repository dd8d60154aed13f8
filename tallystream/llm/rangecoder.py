"""Adaptive range coder for token ids, run over many blocks side by side.

A stream is cut into blocks of ``BLOCK`` ids. Every block starts from the same
model and carries its own checksum, so it can be read alone. The next id is
predicted from the last two ids (order 2), from the last one (order 1) and from
how often each id occurs in the stream (order 0, stored once ahead of the
blocks). The three are mixed by how well the first two have done so far in the
block, and the mixture's share for the id narrows the range of an arithmetic
coder. Numpy handles step i of all blocks at once.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BLOCK = 2048
#: Ids must be below this.
MAX_IDS = 1 << 16
_SLOTS = 1024
#: Chances are parts of ``_ONE`` and stay ``_LEAST`` away from its ends, so that every id keeps a share.
_ONE, _LEAST = 4096, 64
#: Shares of order 0 add up to ``2**_UNIT``.
_UNIT = 19
#: A range has 63 bits. Once it is below this, 32 bits of the code are final.
_SMALL = 1 << 31
_WHOLE, _WORD = (1 << 63) - 1, (1 << 32) - 1
#: A slot holds a guess and, in its last three bits, the trust in it. By trust, first for
#: misses and then for hits: what to add to the slot, and where its chance moves.
_STEP = np.array([0, 0, -1, -2, -2, -3, -3, -4, 1, 1, 1, 1, 1, 1, 1, 0], np.int32)
_AIM = np.repeat([_LEAST, _ONE - _LEAST], 8)


class Coded(NamedTuple):
    """Blocks' coded 32-bit words, one after the other, with sizes and checksums, and all ids' shares."""

    words: bytes
    sizes: list[int]
    checksums: list[int]
    shares: bytes


def _shares(ids: np.ndarray) -> np.ndarray:
    """Each id's part of ``2**_UNIT`` by how often it occurs; at least 1 if it does."""
    counts = np.bincount(ids, minlength=MAX_IDS)
    seen = counts > 0
    spare = (1 << _UNIT) - np.count_nonzero(seen)
    shares = seen + counts * spare // len(ids)
    shares[counts.argmax()] += (1 << _UNIT) - shares.sum()
    return shares


class _Model:
    """Predictions for the next id of every block, those of order 2 in the first row and of order 1 in the second.

    Tables are flat. A slot's entries for all blocks stand side by side, as many blocks
    use the same few slots most.
    """

    def __init__(self, blocks: int, shares: np.ndarray) -> None:
        self.shares, self.below = shares, np.cumsum(shares) - shares
        self.blocks, self.at_slots = blocks, np.arange(blocks) + np.array([[0], [_SLOTS * blocks]])
        self.at_chances = np.arange(2 * blocks).reshape(2, -1) * 8
        self.entries = np.zeros(2 * blocks * _SLOTS, np.int32)
        self.chances = np.full(2 * blocks * 8, _ONE // 4)
        self.context = np.zeros((2, blocks), np.int64)
        self.last = np.zeros(blocks, np.int64)

    def look(self, size: np.ndarray) -> None:
        """Divide ranges of this size among the predictions."""
        self.slots = (self.context & (_SLOTS - 1)) * self.blocks + self.at_slots
        self.found = self.entries.take(self.slots)
        self.guesses = self.found >> 3
        self.states = (self.found & 7).astype(np.int64)
        self.places = self.at_chances + self.states
        self.chance = self.chances.take(self.places)
        two = self.chance[0]
        one = ((_ONE - two) * self.chance[1] >> 12) * (self.guesses[0] != self.guesses[1])
        unit = size >> 12
        self.two, self.one = unit * two, unit * one
        self.rest = self.two + self.one
        self.unit = unit * (_ONE - two - one) >> _UNIT

    def share(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's part of its range."""
        self.hits = ids.astype(np.int32) == self.guesses
        is2, is1 = self.hits
        start = self.rest + self.unit * self.below.take(ids)
        size = self.unit * self.shares.take(ids)
        np.copyto(start, self.two, where=is1)
        np.copyto(size, self.one, where=is1)
        np.copyto(start, 0, where=is2)
        np.copyto(size, self.two, where=is2)
        return start, size

    def update(self, ids: np.ndarray) -> None:
        """Learn the ids that ``share`` was last asked for."""
        cases = self.states + (self.hits.astype(np.int64) << 3)
        self.chances[self.places] = self.chance + (_AIM.take(cases) - self.chance >> 4)
        entries = self.found + _STEP.take(cases)
        np.copyto(entries, ids.astype(np.int32) << 3, where=cases < 2)
        self.entries[self.slots] = entries
        np.add(self.last * 567, ids, out=self.context[0])
        self.context[1] = self.last = ids


def encode(ids: np.ndarray) -> Coded:
    """Code a stream of ids; the last block may be short."""
    n = len(ids)
    if n and int(ids.max()) >= MAX_IDS:
        raise ValueError(f"ids must be below {MAX_IDS}")
    blocks = -(-n // BLOCK)
    if not blocks:
        return Coded(b"", [], [], b"")
    padded = np.full(blocks * BLOCK, ids[-1], np.uint16)
    padded[:n] = ids
    steps = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)[:n]
    shares = _shares(ids)
    model = _Model(blocks, shares)
    low, size = np.zeros(blocks, np.int64), np.full(blocks, _WHOLE)
    width = BLOCK + 2
    first = np.arange(blocks) * width
    out, at = np.zeros(blocks * width, np.uint32), first.copy()
    for now in steps:
        now = now.astype(np.int64)
        model.look(size)
        start, size = model.share(now)
        low += start
        # The 64th bit is carried to the word before, and on while words run over.
        over = at[low < 0]
        while len(over):
            over = over - 1
            out[over] += 1
            over = over[out[over] == 0]
        low &= _WHOLE
        go = np.flatnonzero(size < _SMALL)
        top = low[go]
        out[at[go]] = top >> 31
        low[go] = (top << 32) & _WHOLE
        size[go] <<= 32
        at[go] += 1
        model.update(now)
    out[at] = low >> 31
    out[at + 1] = (low << 1) & _WORD
    at += 2
    sizes = at - first
    used = np.arange(width) < sizes[:, None]
    words = out.reshape(blocks, width)[used].astype("<u4").tobytes()
    raw = ids.astype("<u4")
    checksums = [zlib.crc32(raw[i : i + BLOCK]) for i in range(0, n, BLOCK)]
    return Coded(words, sizes.tolist(), checksums, zlib.compress(shares.astype("<u4").tobytes(), 1))


def decode(coded: Coded, n: int) -> np.ndarray:
    """The ``n`` ids of a stream; raises ``ValueError`` if a block's checksum fails."""
    blocks = len(coded.sizes)
    if not blocks:
        return np.empty(0, np.uint32)
    ends = np.cumsum(coded.sizes)
    words = np.append(np.frombuffer(coded.words, "<u4"), np.zeros(2, np.uint32)).astype(np.int64)
    at = ends - coded.sizes
    shares = np.frombuffer(zlib.decompress(coded.shares), "<u4").astype(np.int64)
    ids_at = np.repeat(np.arange(MAX_IDS, dtype=np.uint16), shares)
    model, size = _Model(blocks, shares), np.full(blocks, _WHOLE)
    left = (words[at] << 31) + (words[at + 1] >> 1)
    # The range has an odd number of bits, so later words are read one bit early.
    words[1:] = ((words[:-1] & 1) << 31) + (words[1:] >> 1)
    at += 2
    steps = np.empty((min(n, BLOCK), blocks), np.uint16)
    for i in range(len(steps)):
        model.look(size)
        place = (left - model.rest).view(np.uint64) // model.unit.view(np.uint64)
        now = ids_at.take(place.view(np.int64), mode="clip").astype(np.int64)
        np.copyto(now, model.guesses[1], where=left < model.rest)
        np.copyto(now, model.guesses[0], where=left < model.two)
        steps[i] = now
        start, size = model.share(now)
        left -= start
        go = np.flatnonzero(size < _SMALL)
        size[go] <<= 32
        left[go] = (left[go] << 32) + words.take(at[go], mode="clip")
        at[go] += 1
        model.update(now)
    ids = np.ascontiguousarray(steps.T).reshape(-1)[:n].astype(np.uint32)
    for i, checksum in enumerate(coded.checksums):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4")) != checksum:
            raise ValueError(f"block {i} is damaged")
    return ids
