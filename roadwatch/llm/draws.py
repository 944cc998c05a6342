"""Random draws without replacement, for counts of any size."""

from __future__ import annotations

import numpy as np

# Counts further than this many standard deviations from the mean are never drawn.
_REACH = 9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` items drawn from ``good + bad`` are good.

    One uniform number is looked up in the distribution itself, which is summed up from
    the ratios of neighbouring chances around its mean. The work grows with the spread of
    the result: some 100,000 steps for a draw of a hundred million from a trillion.
    """
    low, high = max(0, sample - bad), min(good, sample)
    if low == high:
        return low
    total = good + bad
    share = good / total
    spread = np.sqrt(sample * share * (1 - share) * (total - sample) / max(total - 1, 1))
    reach = int(_REACH * spread) + 50
    mean = int(sample * share)
    low, high = max(low, mean - reach), min(high, mean + reach)
    k = np.arange(low, high, dtype=np.int64)
    up = np.log((good - k).astype(float)) + np.log((sample - k).astype(float))
    down = np.log((k + 1).astype(float)) + np.log((bad - sample + k + 1).astype(float))
    chances = np.concatenate([[0.0], np.cumsum(up - down)])
    below = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(below, rng.random() * below[-1], side="right"))


def split_sample(rng: np.random.Generator, left: np.ndarray, sample: int) -> np.ndarray:
    """A multivariate hypergeometric draw: ``sample`` items from colours with ``left`` items each."""
    out = np.zeros(len(left), np.int64)
    rest = int(left.sum())
    for k, size in enumerate(left.tolist()):
        rest -= size
        out[k] = hypergeometric(rng, size, rest, sample)
        sample -= int(out[k])
    return out
