"""A range asymmetric numeral system for blocks of symbols, with tables shared by all blocks.

Symbol ``s`` owns ``slots[s]`` of ``2**TABLE_BITS`` slots, by how often it occurs in the
whole corpus. Symbol ``i`` of a block goes to lane ``i % lanes``; all lanes are coded
side by side with numpy. Their states are written down every ``STEPS`` symbols of a lane:
from each of these checkpoints a reader can start, and whole blocks are read from all
their checkpoints at once.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

TABLE_BITS = 18
LANES = 2048
STEPS = 512
# A block of fewer symbols has fewer lanes, so that each still codes about this many.
LEAST_PER_LANE = 256

_LOW = np.uint64(1 << 31)  # states stay at or above this; they give and take 32 bits at a time
_WORD = np.uint64(32)
_TOP = np.uint64(63 - TABLE_BITS)


@dataclass
class Block:
    """One encoded block: symbols, lanes, and per checkpoint its states, words and checksum."""

    count: int
    lanes: int
    states: bytes  # 64-bit, lane by lane, for every checkpoint
    word_counts: list[int]
    checksums: list[int]  # crc32 of the 32-bit symbols after each checkpoint
    words: bytes


def slots_of(counts: np.ndarray) -> np.ndarray:
    """Shares ``2**TABLE_BITS`` slots out by ``counts``; a symbol that occurs has one at least."""
    total, used = 1 << TABLE_BITS, counts > 0
    spare = total - int(used.sum())
    if spare < 0:
        raise ValueError(f"more than {total} different symbols")
    if spare == total:
        return np.zeros(len(counts), dtype=np.int64)
    slots = used + (counts / counts.sum() * spare).astype(np.int64)
    # What rounding leaves over goes to the symbols that occur most.
    slots[np.argsort(-counts, kind="stable")[: total - int(slots.sum())]] += 1
    return slots


class Coder:
    """Encodes and decodes blocks with one table of slots."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.astype(np.uint64)
        self.starts = np.cumsum(slots).astype(np.uint64) - self.slots
        self.symbols = np.repeat(np.arange(len(slots), dtype=np.uint32), slots)
        # Per slot: its symbol's share, and the slot's place within that share.
        self.share = self.slots[self.symbols].astype(np.uint32)
        places = np.arange(len(self.symbols), dtype=np.uint64) - self.starts[self.symbols]
        self.place = places.astype(np.uint32)
        self.filler = int(np.argmax(slots)) if len(slots) else 0

    def encode(self, symbols: np.ndarray) -> Block:
        """Encodes symbols that all have slots."""
        count = len(symbols)
        if count and (symbols.max() >= len(self.slots) or not self.slots[symbols].all()):
            raise ValueError("a symbol has no slot in the table")
        lanes = min(LANES, max(1, count // LEAST_PER_LANE))
        steps = -(-count // lanes)
        full = np.full(steps * lanes, self.filler, dtype=np.uint32)
        full[:count] = symbols
        full = full.reshape(steps, lanes)
        state = np.full(lanes, _LOW)
        states, words, word_counts = [], [], []
        given = 0
        # A reader goes forward, so the writer goes backward.
        for step in range(steps - 1, -1, -1):
            share = self.slots.take(full[step])
            over = state >= share << _TOP
            out = state[over].astype(np.uint32)
            words.append(out)
            given += len(out)
            state = np.where(over, state >> _WORD, state)
            whole = state // share
            state = (whole << np.uint64(TABLE_BITS)) + (state - whole * share) + self.starts.take(full[step])
            if step % STEPS == 0:
                states.append(state)
                word_counts.append(given)
                given = 0
        size = STEPS * lanes
        return Block(
            count=count,
            lanes=lanes,
            states=b"".join(s.astype("<u8").tobytes() for s in reversed(states)),
            word_counts=word_counts[::-1],
            checksums=[
                zlib.crc32(np.ascontiguousarray(symbols[i : i + size], dtype="<u4"))
                for i in range(0, count, size)
            ],
            words=b"".join(w.astype("<u4").tobytes() for w in reversed(words)),
        )

    def decode(self, block: Block, first: int = 0, last: int | None = None) -> np.ndarray:
        """The symbols after checkpoints ``first`` up to ``last`` (default: all), side by side."""
        checkpoints = len(block.word_counts)
        last = checkpoints if last is None else last
        lanes, n = block.lanes, last - first
        state = np.frombuffer(block.states, "<u8").reshape(checkpoints, lanes)[first:last].astype(np.uint64)
        words = np.append(np.uint32(0), np.frombuffer(block.words, "<u4"))
        at = np.concatenate(([0], np.cumsum(block.word_counts)))[first:last, None]
        steps = min(STEPS, -(-block.count // lanes) - first * STEPS)
        ending = -(-block.count // lanes) - (last - 1) * STEPS  # steps after the last checkpoint
        out = np.zeros((n, steps, lanes), dtype=np.uint32)
        mask = np.uint64((1 << TABLE_BITS) - 1)
        for step in range(steps):
            if step == ending:  # the block ends here; earlier checkpoints go on
                state, at, n = state[:-1], at[:-1], n - 1
            slot = (state & mask).view(np.int64)
            out[:n, step] = self.symbols.take(slot)
            state = self.share.take(slot) * (state >> np.uint64(TABLE_BITS)) + self.place.take(slot)
            takes = state < _LOW
            upto = at + np.cumsum(takes, axis=1)
            # A lane that takes nothing looks at the word before, which is then left out.
            state = np.where(takes, (state << _WORD) | words.take(upto), state)
            at = upto[:, -1:]
        symbols = out.reshape(-1)[: block.count - first * STEPS * lanes]
        size = STEPS * lanes
        for i, known in enumerate(block.checksums[first:last]):
            if zlib.crc32(symbols[i * size : (i + 1) * size].astype("<u4")) != known:
                raise ValueError(f"checkpoint {first + i} of a token block fails its checksum")
        return symbols
