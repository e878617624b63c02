"""Classes of fingerprints within a Hamming distance, by vantage-point search.

All functions work on one shard: a numpy array of distinct 64-bit values.
"""

from __future__ import annotations

import numpy as np

#: A branch with at most this many points is compared directly.
_LEAF = 256
#: Distances held at once, at most.
_BLOCK = 1 << 20


class _Classes:
    """Disjoint classes of the points 0..n-1, named by their smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                above = self.root[self.root]
                if (above == self.root).all():
                    break
                self.root = above


def _compare(points: np.ndarray, rows: np.ndarray, cols: np.ndarray, radius: int, classes: _Classes) -> None:
    step = max(1, _BLOCK // max(1, len(cols)))
    for i in range(0, len(rows), step):
        part = rows[i:i + step]
        near = np.bitwise_count(points[part][:, None] ^ points[cols][None, :]) <= radius
        a, b = np.nonzero(near)
        classes.join(part[a], cols[b])


def _split(points: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, int]:
    """Distances of ``members`` to a vantage point, and the radius that halves them.

    The vantage point is the member farthest from the first one; points nearer
    than the radius go inside.
    """
    far = members[np.bitwise_count(points[members] ^ points[members[0]]).argmax()]
    distance = np.bitwise_count(points[members] ^ points[far]).astype(np.int64)
    cut = int(np.median(distance))
    return distance, max(cut, 1)


def _within(points, members, radius, classes) -> None:
    """Joins all close pairs among ``members``."""
    if len(members) <= _LEAF:
        _compare(points, members, members, radius, classes)
        return
    distance, cut = _split(points, members)
    inside = distance < cut
    # A close pair on both sides of the sphere lies within `radius` of it.
    _across(points, members[inside & (distance >= cut - radius)],
            members[~inside & (distance < cut + radius)], radius, classes)
    _within(points, members[inside], radius, classes)
    _within(points, members[~inside], radius, classes)


def _across(points, left, right, radius, classes) -> None:
    """Joins all close pairs with one end in ``left`` and one in ``right``."""
    if len(left) == 0 or len(right) == 0:
        return
    roots = classes.root[left]
    if (roots == roots[0]).all() and (classes.root[right] == roots[0]).all():
        return  # already one class: no pair can change it
    if len(left) <= _LEAF or len(right) <= _LEAF:
        _compare(points, left, right, radius, classes)
        return
    both = np.concatenate([left, right])
    distance, cut = _split(points, both)
    to_left, to_right = distance[:len(left)], distance[len(left):]
    for side_l, side_r in ((to_left < cut, to_right < cut + radius), (to_left >= cut, to_right >= cut - radius)):
        if side_l.all() and side_r.all():
            _compare(points, left, right, radius, classes)  # this vantage point tells nothing apart
            return
        _across(points, left[side_l], right[side_r], radius, classes)


def close_classes(points: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct 64-bit ``points``, the index of its class's first member.

    Two points are in one class when a chain of steps of at most ``radius``
    differing bits leads from one to the other.
    """
    classes = _Classes(len(points))
    _within(points, np.arange(len(points)), radius, classes)
    return classes.root
