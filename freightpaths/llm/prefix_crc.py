"""Compute the CRC-32 of any substring from two prefix CRCs, without rescanning the substring.

A CRC is linear over GF(2): ``crc(A + B) = shift(crc(A), len(B)) ^ crc(B)``, where ``shift``
multiplies by ``x ** (8 * len(B))`` modulo the CRC polynomial. A substring's CRC is therefore the
shifted prefix CRC at its start XORed with the prefix CRC at its end.
"""

from __future__ import annotations

import numpy as np

# The bit-reversed CRC-32 polynomial used by zlib and Ethernet.
_POLYNOMIAL = 0xEDB88320
# Shift distances are split into digits of this many bits, and the data into lanes of 2 ** _DIGIT_BITS bytes.
_DIGIT_BITS = 6
_LANE_BYTES = 1 << _DIGIT_BITS


class CrcShiftTables:
    """Lookup tables for multiplying a CRC by powers of ``x``, with one table per distance digit and CRC byte."""

    def __init__(self) -> None:
        self._identity = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        byte_shift = self._identity
        for _ in range(8):
            byte_shift = (byte_shift >> 1) ^ (byte_shift & 1) * np.uint32(_POLYNOMIAL)
        #: Lookup table for bytewise CRC updates, indexed by the low byte.
        self.byte_table = byte_shift[0]
        self._unit, self._places = byte_shift, []

    def shift(
        self, crcs: np.ndarray, distances: np.ndarray, place: int = 0
    ) -> np.ndarray:
        """Shift each CRC by its distance, in units of ``_LANE_BYTES ** place`` bytes."""
        shifted = _multiply(
            self._tables(place), (distances & (_LANE_BYTES - 1)) << 10, crcs
        )
        if len(pending := np.flatnonzero(distances >> _DIGIT_BITS)):
            shifted[pending] = self.shift(
                shifted[pending], distances[pending] >> _DIGIT_BITS, place + 1
            )
        return shifted

    def _tables(self, place: int) -> np.ndarray:
        while len(self._places) <= place:
            digit_tables = [self._identity]
            for _ in range(_LANE_BYTES):
                digit_tables.append(_multiply(self._unit, 0, digit_tables[-1]))
            self._unit = digit_tables.pop()
            self._places.append(np.stack(digit_tables))
        return self._places[place]


class RunningCrc:
    """Prefix CRCs of a byte array, computed in a single pass.

    The data is split into lanes that are processed in lockstep, each starting from an empty CRC. The
    per-lane CRCs are then combined by shifts in a prefix scan that doubles its stride at each step.
    """

    def __init__(self, data: np.ndarray, shift_tables: CrcShiftTables) -> None:
        self._shifts = shift_tables
        lanes = np.append(
            data, np.zeros(_LANE_BYTES - len(data) % _LANE_BYTES, np.uint8)
        ).reshape(-1, _LANE_BYTES)
        self._within = np.empty(lanes.T.shape, np.uint32)
        register = np.full(len(lanes), 0xFFFFFFFF, np.uint32)
        for prefix_crcs, byte in zip(self._within, lanes.T):
            np.invert(register, out=prefix_crcs)
            register = shift_tables.byte_table.take(
                register.astype(np.uint8) ^ byte
            ) ^ (register >> 8)

        self._before = np.append(np.uint32(0), ~register[:-1])
        stride = 1
        while stride < len(lanes):
            self._before[stride:] ^= shift_tables.shift(
                self._before[:-stride], np.full(len(lanes) - stride, stride), place=1
            )
            stride *= 2

    def prefixes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the prefix CRC for each length in bytes."""
        lane = lengths >> _DIGIT_BITS
        offset = lengths & (_LANE_BYTES - 1)
        return self._shifts.shift(self._before[lane], offset) ^ self._within.take(
            offset * len(self._before) + lane
        )

    def between(
        self, start_crcs: np.ndarray, end_crcs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the CRCs of substrings, given their lengths and the :meth:`prefixes` at their starts and ends."""
        return self._shifts.shift(start_crcs, lengths) ^ end_crcs


def _multiply(
    tables: np.ndarray, offset: np.ndarray | int, crcs: np.ndarray
) -> np.ndarray:
    """Apply to each CRC the linear map stored as four 256-entry tables starting at its ``offset``."""
    product = tables.take(offset + (crcs & 0xFF))
    for byte in range(1, 4):
        product ^= tables.take(offset + ((crcs >> 8 * byte) & 0xFF | byte << 8))
    return product
