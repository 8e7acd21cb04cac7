"""Counting quotient filters: sorted sets of keys with exact counters.

A key is a row of 64-bit integers. An invertible scramble mixes the whole row
into its first integer. That integer's upper bits, the quotient, tell where in
the filter the key belongs, and a bit vector of about two bits per key stores
them all. The rest, the remainder, is stored in full, so keys come back exactly.
Small counters take one byte. Filters are sorted, so equal keys of several
filters meet when they are merged.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_SHIFTS = (30, 27, 31)
_WEIGHT = 0x9E3779B97F4A7C15  # odd; its powers weigh the other integers of a row


def _scramble(x: np.ndarray) -> np.ndarray:
    for shift, factor in zip(_SHIFTS, (*_MULTIPLIERS, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


def _unscramble(x: np.ndarray) -> np.ndarray:
    for shift, factor in zip(reversed(_SHIFTS), (1, *reversed(_MULTIPLIERS))):
        x = x * np.uint64(pow(factor, -1, 1 << 64))
        x = x ^ (x >> np.uint64(shift)) ^ (x >> np.uint64(2 * shift))
    return x


def _rest(rows: np.ndarray) -> np.ndarray:
    """What the integers after the first add to it before the scramble."""
    weights = [pow(_WEIGHT, i, 1 << 64) for i in range(1, rows.shape[1])]
    return rows[:, 1:] @ np.array(weights, dtype=np.uint64)


def scrambled(rows: np.ndarray) -> np.ndarray:
    """Keys for the filter from plain ``rows`` of unsigned 64-bit integers."""
    return np.column_stack([_scramble(rows[:, 0] + _rest(rows)), rows[:, 1:]])


def unscrambled(keys: np.ndarray) -> np.ndarray:
    """The plain rows that ``scrambled`` made ``keys`` from."""
    return np.column_stack([_unscramble(keys[:, 0]) - _rest(keys), keys[:, 1:]])


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order of their first integer, and the sums of their counts."""
    order = np.argsort(keys[:, 0], kind="stable")
    same_first = np.diff(keys[order, 0]) == 0
    if (same_first & (np.diff(keys[order, 1:], axis=0) != 0).any(axis=1)).any():
        order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    first = np.flatnonzero(new)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def pack(keys: np.ndarray, counts: np.ndarray, shared: int) -> dict[str, bytes | int]:
    """Store sorted keys whose first integers agree in the upper ``shared`` bits."""
    m = len(keys)
    bits = max(0, min(m.bit_length() - 1, 63 - shared))
    low = 64 - shared - bits
    first = keys[:, 0]
    quotient = (first << np.uint64(shared)) >> np.uint64(64 - bits) if bits else np.zeros(m, dtype=np.uint64)
    places = np.zeros((1 << bits) + m, dtype=bool)
    places[quotient.astype(np.int64) + np.arange(m)] = True
    width = -(-low // 8)
    remainder = (first & np.uint64((1 << low) - 1)).astype("<u8").view(np.uint8).reshape(m, 8)[:, :width]
    large = counts > 255
    return {"size": m, "places": np.packbits(places).tobytes(), "remainders": remainder.tobytes(),
            "rest": keys[:, 1:].astype("<u8").tobytes(), "counts": np.where(large, 0, counts).astype("u1").tobytes(),
            "large": counts[large].astype("<i8").tobytes()}


def unpack(row: dict, shared: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a stored filter; ``prefix`` holds the shared bits."""
    m = row["size"]
    bits = max(0, min(m.bit_length() - 1, 63 - shared))
    low = 64 - shared - bits
    places = np.unpackbits(np.frombuffer(row["places"], "u1"), count=(1 << bits) + m)
    quotient = (np.flatnonzero(places) - np.arange(m)).astype(np.uint64)
    width = -(-low // 8)
    remainder = np.zeros((m, 8), dtype=np.uint8)
    remainder[:, :width] = np.frombuffer(row["remainders"], "u1").reshape(m, width)
    upper = np.uint64((prefix << (64 - shared)) & ((1 << 64) - 1)) | (quotient << np.uint64(low))
    counts = np.frombuffer(row["counts"], "u1").astype(np.int64)
    counts[counts == 0] = np.frombuffer(row["large"], "<i8")
    rest = np.frombuffer(row["rest"], "<u8").reshape(m, -1) if row["rest"] else np.zeros((m, 0), dtype="<u8")
    return np.column_stack([upper | remainder.view("<u8")[:, 0], rest]), counts
