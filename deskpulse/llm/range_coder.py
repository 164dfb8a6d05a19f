"""Range asymmetric numeral system with one static frequency table.

A block of token ids is dealt over ``LANES`` interleaved coder states, so each
step codes one id of every lane at once. The coder works backwards and the
decoder forwards. Every ``CHECKPOINT_STEPS`` steps the states are kept, and
decoding can start at any of them.
"""

from __future__ import annotations

import numpy as np

LANES = 1024
CHECKPOINT_STEPS = 256
TABLE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64((1 << TABLE_BITS) - 1)
_BITS = np.uint64(TABLE_BITS)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of ``2 ** TABLE_BITS`` with at least 1 for each id."""
    size = 1 << TABLE_BITS
    if len(counts) > size // 2:
        raise ValueError("too many ids for the frequency table")
    share = counts / max(1, counts.sum()) * (size - len(counts))
    table = 1 + np.floor(share).astype(np.int64)
    table[np.argmax(counts)] += size - table.sum()
    return table.astype(np.uint64)


class Coder:
    def __init__(self, table: np.ndarray):
        self.table = table.astype(np.uint64)
        self.begin = np.cumsum(self.table) - self.table
        self.limit = self.table << np.uint64(63 - TABLE_BITS)
        self.ids = np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code words, and for each checkpoint the states and the first code word."""
        steps = -(-len(ids) // LANES)
        padded = np.zeros(steps * LANES, np.int64)
        padded[: len(ids)] = ids
        table, begin, limit = (x[padded].reshape(steps, LANES) for x in (self.table, self.begin, self.limit))
        state = np.full(LANES, _LOW)
        words: list[np.ndarray] = []
        states, left = [], []
        written = 0
        for step in range(steps - 1, -1, -1):
            full = state >= limit[step]
            words.append(state[full].astype(np.uint32))
            written += len(words[-1])
            state = np.where(full, state >> _WORD, state)
            whole, rest = np.divmod(state, table[step])
            state = (whole << _BITS) + rest + begin[step]
            if step % CHECKPOINT_STEPS == 0:
                states.append(state)
                left.append(written)
        code = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
        return code, np.array(states[::-1], np.uint64).reshape(-1, LANES), written - np.array(left[::-1], np.int64)

    def decode(self, code: np.ndarray, states: np.ndarray, firsts: np.ndarray, n: int, checkpoint: int = 0) -> np.ndarray:
        """Ids of a block of ``n`` from the given checkpoint to its end."""
        steps = -(-n // LANES)
        start = checkpoint * CHECKPOINT_STEPS
        out = np.empty((max(0, steps - start), LANES), np.uint32)
        if not len(out):
            return out.ravel()
        state, at = states[checkpoint].copy(), int(firsts[checkpoint])
        for step in range(len(out)):
            slot = state & _MASK
            found = self.ids[slot]
            out[step] = found
            state = self.table[found] * (state >> _BITS) + slot - self.begin[found]
            low = np.flatnonzero(state < _LOW)
            state[low] = (state[low] << _WORD) | code[at : at + len(low)]
            at += len(low)
        return out.ravel()[: n - start * LANES]
