"""Hashed character n-grams and words of a text, as numpy bucket numbers."""

from __future__ import annotations

import numpy as np

_STEP, _MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def code_points(text: str) -> np.ndarray:
    """The text's code points with one space before and after it."""
    return np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)


def character_buckets(points: np.ndarray, sizes: tuple[int, ...], bits: int) -> list[np.ndarray]:
    """For each n in the ascending ``sizes``, the bucket (of 2^bits) of every n-gram."""
    out = []
    rolled = points.copy()
    for n in range(2, sizes[-1] + 1):
        if n > len(points):
            break
        rolled = rolled[:-1] * _STEP
        rolled ^= points[n - 1:]
        if n in sizes:
            out.append((rolled + np.uint32(n)) * _MIX >> np.uint32(32 - bits))
    return out


def word_buckets(points: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of every run of characters other than white space.

    A word's hash is the sum of its characters, each mixed with its place.
    """
    blank = (points == 32) | ((points >= 9) & (points <= 13))
    edges = np.flatnonzero(blank)
    starts = edges[:-1][np.diff(edges) > 1] + 1
    if len(starts) == 0:
        return np.empty(0, np.uint32)
    place = np.arange(len(points), dtype=np.uint32)
    place -= np.repeat(place[edges], np.diff(np.append(edges, len(points))))
    mixed = (points + place * _MIX) * _STEP
    mixed ^= mixed >> np.uint32(15)
    mixed *= _MIX
    mixed[blank] = 0
    return (np.add.reduceat(mixed, starts) * _STEP >> np.uint32(7)) & np.uint32((1 << bits) - 1)
