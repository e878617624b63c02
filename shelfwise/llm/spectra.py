"""Eigendecomposition of a covariance, updated one vector at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps
_STEPS = 40


@dataclass
class Spectrum:
    """``count`` vectors by their mean and their scatter (sum of squared deviations).

    The scatter is ``basis @ diag(values) @ basis.T``, values ascending.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Takes in one vector: a rank-one update by its distance from the mean."""
        off = vector - self.mean
        self.values, self.basis = rank_one(self.values, self.basis, off, self.count / (self.count + 1))
        self.count += 1
        self.mean = self.mean + off / self.count

    def merge(self, other: Spectrum) -> None:
        """Takes in another spectrum: one update per direction of its scatter, one for the means."""
        if not other.count:
            return
        for value, direction in zip(other.values, other.basis.T):
            self.values, self.basis = rank_one(self.values, self.basis, direction, value)
        both = self.count + other.count
        off = other.mean - self.mean
        self.values, self.basis = rank_one(self.values, self.basis, off, self.count * other.count / both)
        self.mean = self.mean + off * (other.count / both)
        self.count = both


def rank_one(values: np.ndarray, basis: np.ndarray, vector: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and vectors of ``basis @ diag(values) @ basis.T + weight * outer(vector, vector)``.

    ``weight`` is not negative.  Directions that the vector does not touch
    are deflated: they keep their eigenpair.  So are all but one direction of
    equal eigenvalues, after a rotation among them.  The others' new values
    are the roots of the secular equation.
    """
    part = vector @ basis
    mass = weight * (part @ part)
    tolerance = 8 * _EPS * max(values[-1], mass)
    if mass <= tolerance:
        return values, basis
    touched = np.flatnonzero(weight * np.abs(part) * np.sqrt(part @ part) > tolerance)
    if (np.diff(values[touched]) <= tolerance).any():
        basis, part = basis.copy(), part.copy()
        kept = [touched[0]]
        for i in touched[1:]:
            last = kept[-1]
            if values[i] - values[last] > tolerance:
                kept.append(i)
                continue
            length = np.hypot(part[last], part[i])  # the later direction takes the part of both
            cos, sin = part[i] / length, part[last] / length
            basis[:, [last, i]] = basis[:, [last, i]] @ np.array([[cos, sin], [-sin, cos]])
            part[last], part[i] = 0, length
            kept[-1] = i
        touched = np.array(kept)
    roots, turn = _secular(values[touched], part[touched], weight)
    values, basis = values.copy(), basis if basis.flags.owndata else basis.copy()
    new = basis.copy()
    values[touched], new[:, touched] = roots, basis[:, touched] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], new[:, order]


def _secular(poles: np.ndarray, part: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and vectors of ``diag(poles) + weight * outer(part, part)``.

    ``poles`` ascend strictly and ``part`` has no zero.  Each root lies
    between its pole and the next; it is kept as the distance from the nearer
    one, so that differences between roots and poles lose no digits.
    """
    n = len(poles)
    square = weight * part * part
    after = np.append(poles[1:], poles[-1] + 2 * square.sum())
    half = (after - poles) / 2
    own = np.arange(n)
    lower = (own[:, None] >= own).astype(float)  # poles at or below the root
    gaps = poles - poles[:, None]
    left = 1 + (1 / (gaps - half[:, None])) @ square >= 0  # the root is nearer to its own pole
    left[-1], half[-1] = True, 2 * half[-1]
    gaps = np.where(left[:, None], gaps, poles - after[:, None])
    first, second = np.where(left, 0, poles - after), np.where(left, after - poles, 0)
    low, high = np.where(left, 0, -half), np.where(left, half, 0)
    at, done = (low + high) / 2, np.zeros(n, bool)
    for _ in range(_STEPS):
        near = 1 / (gaps - at[:, None])
        value = 1 + near @ square
        near *= near
        slope = near @ square
        near *= lower
        below = near @ square
        above = slope - below
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # The next guess solves a model with the two poles around the root and the same slopes.
        a, b = first - at, second - at
        c = value - a * below - b * above
        p, q = (a + b) * value - a * b * (below + above), a * b * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            guess = at + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        close = np.abs(guess - at) <= 1e-8 * np.abs(at)  # steps shrink quadratically: the guess has all digits
        guess = np.where(close | (guess > low) & (guess < high), guess, (low + high) / 2)
        at = np.where(done, at, guess)
        done |= close
        if done.all():
            break
    away = at[:, None] - gaps  # root minus pole
    # The part that has exactly these roots makes the vectors orthogonal to working precision.
    spread = poles[:, None] - poles
    np.fill_diagonal(spread, 1)
    exact = np.sqrt(np.abs((away / spread).prod(axis=0))) * np.sign(part)
    turn = exact[:, None] / away.T
    turn /= np.sqrt((turn * turn).sum(axis=0))
    return np.where(left, poles, after) + at, turn
