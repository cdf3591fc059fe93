"""Elias-Fano encoding of a non-decreasing sequence, with random access through ``select``.

n values below u take about 2 + log2(u / n) bits each. The low bits of each value are bit-packed. The high
bits are unary-coded: value i sets bit ``high + i``. The position of every 256th set bit is sampled, so
locating the i-th only requires a popcount scan over a few words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SAMPLE_INTERVAL = 256


class EliasFano(NamedTuple):
    """An encoded sequence. ``header`` holds its length, its first value and the number of low bits."""

    header: np.ndarray
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of signed 64-bit values."""
        values = np.asarray(values, np.int64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs values that never fall.")
        base = values[0] if len(values) else 0
        offsets = (values - base).view(np.uint64)
        width = max(
            0, (int(offsets.max(initial=0)) // max(len(values), 1)).bit_length() - 1
        )

        low = np.unpackbits(
            offsets.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        set_positions = (offsets >> np.uint64(width)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(set_positions.max(initial=0) + 1, np.uint8)
        high[set_positions] = 1
        header = np.array([len(values), base, width], np.int64)
        return cls(
            header,
            _pack_bits(low[:, :width].ravel()),
            _pack_bits(high),
            set_positions[::SAMPLE_INTERVAL].astype(np.uint32),
        )

    @property
    def length(self) -> int:
        """The number of values."""
        return int(self.header[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.length)):
            raise IndexError(f"The sequence has {self.length} values.")
        _, base, width = self.header.tolist()
        high = (self._places_of_ones(indices) - indices).view(np.uint64)
        return ((high << np.uint64(width)) | self._low_bits(indices, width)).view(
            np.int64
        ) + base

    def _low_bits(self, indices: np.ndarray, width: int) -> np.ndarray:
        word_index = indices * width // 64
        shift = (indices * width % 64).view(np.uint64)
        next_word_bits = (
            self.low[word_index + 1] << (np.uint64(63) - shift)
        ) << np.uint64(1)
        return ((self.low[word_index] >> shift) | next_word_bits) & np.uint64(
            2**width - 1
        )

    def _places_of_ones(self, indices: np.ndarray) -> np.ndarray:
        sample_positions = self.samples[indices // SAMPLE_INTERVAL].astype(np.int64)
        to_skip = indices % SAMPLE_INTERVAL
        word_index = sample_positions // 64
        shift = (sample_positions % 64).view(np.uint64)
        bits = (self.high[word_index] >> shift) << shift
        while (pending := np.flatnonzero(np.bitwise_count(bits) <= to_skip)).size:
            to_skip[pending] -= np.bitwise_count(bits[pending])
            word_index[pending] += 1
            bits[pending] = self.high[word_index[pending]]
        unpacked = np.unpackbits(
            bits.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        return word_index * 64 + (
            unpacked.cumsum(axis=1, dtype=np.uint8) <= to_skip[:, None]
        ).sum(axis=1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into little-endian 64-bit words, with a padding word for reads past the last one."""
    return np.packbits(np.pad(bits, (0, 128 - len(bits) % 64)), bitorder="little").view(
        "<u8"
    )
