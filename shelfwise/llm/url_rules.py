"""Allow and block rules for URLs, matched all at once by a bit-parallel automaton."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def canonical_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_behind_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def canonical_path(url: Column) -> Column:
    """What follows the host up to a ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_behind_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


@dataclass(frozen=True)
class Rule:
    """``text`` is a host, which also stands for its subdomains, and a path prefix, as in ``example.net/en/``.

    A ``*`` stands for any characters but a slash.
    """

    text: str
    verdict: str


class UrlAutomaton:
    """Shift-And automaton for the globs of all rules.

    A rule becomes the glob ``*.host/path**`` over ``.host/path`` of a URL.
    Every glob has one bit per literal byte and one for its start, all packed
    side by side into 64-bit words.  A set bit says that the glob has matched
    up to there; bits before a star also stay set.
    """

    def __init__(self, rules: list[Rule]):
        # Longest first, so that the lowest bit among the finished globs is the answer.
        self.rules = sorted(rules, key=lambda r: -len(r.text))
        size = sum(len(r.text.encode().replace(b"*", b"")) + 2 for r in self.rules)
        self.words = size // 64 + 1
        self.literal = np.zeros((256, self.words), np.uint64)
        self.stay, self.stay_in_part = np.zeros(self.words, np.uint64), np.zeros(self.words, np.uint64)
        self.first, self.last = np.zeros(self.words, np.uint64), np.zeros(self.words, np.uint64)
        self.ends = []
        bit = 0
        for rule in self.rules:
            self._set(self.first, bit)
            for byte in b"*." + rule.text.encode():
                if byte == ord("*"):
                    self._set(self.stay_in_part, bit)
                else:
                    bit += 1
                    self._set(self.literal[byte], bit)
            self._set(self.stay, bit)
            self._set(self.last, bit)
            self.ends.append(bit)
            bit += 1

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= np.uint64(1 << bit % 64)

    def match(self, urls: list[bytes]) -> np.ndarray:
        """Number of the longest fitting rule in ``rules`` for each URL, -1 where none fits."""
        sizes = np.array([len(u) for u in urls], np.int64)
        order = np.argsort(-sizes, kind="stable")  # those still being read stay in front
        text = np.frombuffer(b"".join(urls) + b" ", np.uint8)
        start = (np.cumsum(sizes) - sizes)[order]
        reading = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.tile(self.first, (len(urls), 1))
        for at, n in enumerate(reading.tolist()):
            byte, now = text[start[:n] + at], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= self.literal[byte]
            state[:n] = moved | now & np.where((byte == ord("/"))[:, None], self.stay, self.stay | self.stay_in_part)
        done = state & self.last
        found = np.full(len(urls), -1)
        for word in range(self.words - 1, -1, -1):
            column = done[:, word]
            lowest = np.bitwise_count((column & (~column + np.uint64(1))) - np.uint64(1)).astype(np.int64)
            hit = column != 0
            found[order[hit]] = np.searchsorted(self.ends, 64 * word + lowest[hit])
        return found


def judge(rules: list[Rule], host: Column, path: Column, default: str = "allow") -> Column:
    """Struct of ``rule`` and ``verdict``: the longest rule that fits, else null and ``default``.

    Hosts and paths come from :func:`canonical_host` and :func:`canonical_path`.
    """
    automaton = UrlAutomaton(rules)

    @F.pandas_udf("int")
    def longest(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        urls = [f".{h}{p}".encode("utf-8", "surrogatepass") for h, p in zip(hosts, paths)]
        return pd.Series(automaton.match(urls), dtype="int32")

    known = F.array(*(F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))
                      for r in automaton.rules))
    other = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    return F.coalesce(F.get(known, longest(host, path)), other)
