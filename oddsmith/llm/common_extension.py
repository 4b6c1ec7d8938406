"""Longest common extension (LCE) queries using a difference-cover sample of suffixes.

Every residue modulo `MODULUS` is a difference of two members of `COVER`, so any two positions can
be shifted onto sampled positions by a shared offset below `MODULUS`. Symbols before that offset are
compared directly. The sampled suffixes are sorted, and their LCE is a range minimum query over the
longest common prefix (LCP) array (Burkhardt and Kärkkäinen, 2003; Puglisi and Turpin, 2008).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set that samples about one in seven suffixes.
MODULUS, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)


class CommonExtensionIndex:
    """An LCE index over a sequence of non-negative 32-bit `symbols`."""

    def __init__(self, symbols: np.ndarray) -> None:
        n_blocks = len(symbols) // MODULUS + 1
        # Pad with unique sentinels so that comparisons cannot run out of bounds.
        padding = (
            np.arange((n_blocks + 1) * MODULUS - len(symbols))
            + symbols.max(initial=0)
            + 1
        )
        self._symbols = np.concatenate([symbols, padding], dtype=np.int32)
        self._samples = (np.arange(n_blocks)[:, None] * MODULUS + COVER).ravel()
        # Map each difference d to a cover member m such that (m + d) % MODULUS is also a member.
        self._meeting_point = np.zeros(MODULUS, np.int64)
        for member in COVER:
            self._meeting_point[np.subtract(COVER, member) % MODULUS] = member

        prefix_ranks = self._prefix_ranks()
        self._ranks = prefix_ranks[-1]
        self._minima = _build_sparse_table(self._neighbour_extensions(prefix_ranks))

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions. The two positions must differ."""
        offsets = (self._meeting_point[(right - left) % MODULUS] - left) % MODULUS
        lengths = self._compare(left, right, offsets)
        matched = np.flatnonzero(lengths == offsets)
        ranks = [
            self._ranks[self._sample_at(side[matched] + offsets[matched])]
            for side in (left, right)
        ]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        lengths[matched] += np.minimum(
            self._minima[level, low], self._minima[level, high - 2**level]
        )
        return lengths

    def _sample_at(self, positions: np.ndarray) -> np.ndarray:
        blocks, residues = np.divmod(positions, MODULUS)
        return blocks * len(COVER) + np.searchsorted(COVER, residues)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCE lengths by direct symbol comparison, capped at `limits`."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        step = 0
        while len(active):
            shifted = self._symbols[step:]
            active = active[shifted[left[active]] == shifted[right[active]]]
            lengths[active] = step = step + 1
            active = active[limits[active] > step]
        return lengths

    def _prefix_ranks(self) -> list[np.ndarray]:
        """Rank sampled suffixes by their first 1, 2, 4, ... blocks until all ranks are unique.

        Sampled positions repeat every block, so prefix doubling needs no unsampled suffixes.
        """
        n = len(self._samples)
        blocks = sliding_window_view(self._symbols, MODULUS)[self._samples].astype(
            ">u4"
        )
        buffers = [None, pa.py_buffer(blocks.tobytes())]
        block_keys = pa.Array.from_buffers(pa.binary(blocks[0].nbytes), n, buffers)
        levels = [
            pc.rank(block_keys, tiebreaker="dense").to_numpy().astype(np.int64) - 1
        ]
        while (ranks := levels[-1]).max() < n - 1:
            next_ranks = ranks[len(COVER) << (len(levels) - 1) :] + 1
            pair_keys = ranks * (n + 1) + np.pad(next_ranks, (0, n - len(next_ranks)))
            levels.append(np.unique(pair_keys, return_inverse=True)[1])
        return levels

    def _neighbour_extensions(self, prefix_ranks: list[np.ndarray]) -> np.ndarray:
        """Build the LCP array: the LCE of each sampled suffix with the next in sorted order."""
        order = np.argsort(prefix_ranks[-1])
        left, right, offsets = order[:-1], order[1:], np.zeros(len(order) - 1, np.int64)
        for level, ranks in reversed(list(enumerate(prefix_ranks[:-1]))):
            offsets += (len(COVER) << level) * (
                ranks[left + offsets] == ranks[right + offsets]
            )
        ends = (self._samples[side + offsets] for side in (left, right))
        return offsets // len(COVER) * MODULUS + self._compare(
            *ends, np.full(len(left), MODULUS)
        )


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum sparse table, where entry [k, i] is min(values[i : i + 2**k])."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    return table
