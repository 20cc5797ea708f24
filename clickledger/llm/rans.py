"""A static range asymmetric numeral system (Duda, 2013) with interleaved states (Giesen, 2014).

Symbol ``i`` of a block is assigned to lane ``i % num_lanes``. Each step is vectorized across the
lanes with NumPy, and all lanes share one stream of 32-bit words.
"""

import numpy as np

# Between symbols, each state is in the range [2^31, 2^63).
_STATE_LOWER_BOUND = 1 << 31
_MAX_LANES = 2048
_MIN_SYMBOLS_PER_LANE = 512


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to a power of two, keeping every observed symbol's frequency nonzero."""
    counts = counts if counts.any() else np.ones_like(counts)
    total = 1 << (len(counts).bit_length() + 4)
    remaining = total - np.count_nonzero(counts)
    scaled = (counts / counts.sum() * remaining).astype(np.int64) + (counts > 0)
    scaled[counts.argmax()] += total - scaled.sum()
    return scaled


class RansCoder:
    """Block encoder and decoder using a static frequency table that sums to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self._sizes = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bits = int(frequencies.sum()).bit_length() - 1
        self._symbols = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block into the decoder's initial lane states and words in decoding order."""
        freqs = self._sizes[symbols]
        cum_freqs = self._starts[symbols]
        if not freqs.all():
            raise ValueError("A symbol is missing from the frequency table")
        num_lanes = min(len(symbols) // _MIN_SYMBOLS_PER_LANE + 1, _MAX_LANES)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = [np.empty(0, np.uint32)]
        for offset in reversed(range(0, len(symbols), num_lanes)):
            freq = freqs[offset : offset + num_lanes]
            state = states[: len(freq)]
            renorm_lanes = np.flatnonzero(state >> (63 - self._bits) >= freq)
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, freq)
            state[:] = (
                (quotient << self._bits)
                + remainder
                + cum_freqs[offset : offset + num_lanes]
            )
        return states, np.concatenate(words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, num_symbols: int
    ) -> np.ndarray:
        states = states.astype(np.uint64)
        symbols = np.empty(num_symbols, np.uint32)
        words_read = 0
        for offset in range(0, num_symbols, len(states)):
            state = states[: num_symbols - offset]
            slot = state & ((1 << self._bits) - 1)
            symbol = self._symbols.take(slot.view(np.int64)).astype(np.int64)
            symbols[offset : offset + len(state)] = symbol
            state >>= self._bits
            state *= self._sizes.take(symbol)
            state += slot - self._starts.take(symbol)
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("The block does not decode to its end")
        return symbols
