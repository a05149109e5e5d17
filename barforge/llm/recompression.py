"""Longest common extensions over a run-length grammar built by recompression.

Rounds alternate between two steps. Block compression names every maximal block of
one repeated symbol; pair compression splits the symbols into two sides by a hash
and names every pair that goes from the left side to the right. Whether a place is
a border between two new symbols depends on its two neighbours alone, so equal
stretches are cut alike except at their ends, and an extension needs a few
comparisons a round instead of one a symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class Round:
    """One round's symbols and how they group into those of the next round.

    A gap g lies before symbol g; ``border`` says which gaps remain in the next round,
    ``up`` gives their number there, and ``first`` leads back.
    """

    symbols: np.ndarray
    border: np.ndarray
    up: np.ndarray
    first: np.ndarray
    blocks: bool


def _next(symbols: np.ndarray, blocks: bool, turn: int, unused: int) -> tuple[Round, np.ndarray, int]:
    """The round's grouping, the next round's symbols and the number of different new names."""
    border = np.ones(len(symbols) + 1, bool)
    if blocks:
        border[1:-1] = symbols[1:] != symbols[:-1]
    else:
        # The top bit of a hash, another one each round, puts about half of the symbols on either side.
        factor = np.uint64(0x9E3779B97F4A7C15 * (2 * turn + 1) & 2 ** 64 - 1)
        right = symbols.astype(np.uint64) * factor >= np.uint64(2 ** 63)
        border[1:-1] = right[:-1] | ~right[1:]
    first = np.flatnonzero(border)
    size = np.diff(first)
    grouped = np.flatnonzero(size > 1)
    after = symbols[first[:-1]]
    # Equal names mean equal contents: a name stands for a first symbol and its block's size or its partner.
    other = size[grouped] if blocks else symbols[first[grouped] + 1]
    names, known = pd.factorize(after[grouped] * (int(other.max(initial=0)) + 1) + other)
    after[grouped] = unused + names
    return Round(symbols, border, np.cumsum(border) - 1, first, blocks), after, len(known)


class Grammar:
    """Rounds of a sequence of small non-negative integers; its first and last symbol must be unique."""

    def __init__(self, symbols: np.ndarray):
        self.rounds: list[Round] = []
        now, blocks, unused = symbols.astype(np.int64), True, int(symbols.max()) + 1
        repeats = True
        # Once every symbol occurs once, no extension passes one.
        while repeats:
            made, now, new = _next(now, blocks, len(self.rounds), unused)
            self.rounds.append(made)
            unused += new
            blocks = not blocks
            # Only a round that names no group twice can leave no repeated symbol.
            repeats = new < (np.diff(made.first) > 1).sum() or len(pd.unique(now)) < len(now)

    def extend(self, left: np.ndarray, right: np.ndarray, forward: bool = True) -> np.ndarray:
        """How many symbols agree after (or before) each pair of different gaps."""
        a, b, side = left.copy(), right.copy(), 0 if forward else -1
        step = 1 if forward else -1
        height = np.zeros(len(a), np.int64)

        def advance(r: Round, k: np.ndarray) -> None:
            """Pass the equal symbols beside gaps k: one, or a whole block's equal part."""
            k = k[r.symbols[a[k] + side] == r.symbols[b[k] + side]]
            if r.blocks:
                end = 1 if forward else 0
                rest = np.minimum(*(np.abs(r.first[r.up[x[k] + side] + end] - x[k]) for x in (a, b)))
            else:
                rest = 1
            a[k] += step * rest
            b[k] += step * rest

        rising = np.arange(len(a))
        for number, r in enumerate(self.rounds):
            # Past one or two equal symbols both gaps are borders, unless the stretch ends there.
            for _ in range(1 if r.blocks else 2):
                advance(r, rising[~(r.border[a[rising]] & r.border[b[rising]])])
            rising = rising[r.border[a[rising]] & r.border[b[rising]]]
            a[rising], b[rising] = r.up[a[rising]], r.up[b[rising]]
            height[rising] = number + 1
        for number in range(len(self.rounds) - 1, -1, -1):
            r = self.rounds[number]
            falling = np.flatnonzero(height == number + 1)
            a[falling], b[falling] = r.first[a[falling]], r.first[b[falling]]
            height[falling] = number
            advance(r, np.flatnonzero(height == number))
        return np.abs(a - left)
