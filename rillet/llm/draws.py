"""Exact random splits of counts: how many of each kind a blind draw takes."""

from __future__ import annotations

import math
import random


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many good items ``draws`` without replacement take.

    Walks outwards from the most likely count, so a draw takes steps in the
    order of the standard deviation, for populations of any size.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    start = math.exp(ways(good, mode) + ways(bad, draws - mode) - ways(good + bad, draws))
    left = rng.random() - start
    up, down, p_up, p_down = mode, mode, start, start
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def split_draw(rng: random.Random, counts: list[int], draws: int) -> list[int]:
    """How many of each kind ``draws`` take from ``counts`` (multivariate)."""
    left, out = sum(counts), []
    for n in counts:
        left -= n
        out.append(hypergeometric(rng, n, left, draws))
        draws -= out[-1]
    return out
