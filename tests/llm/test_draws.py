"""Draws without replacement against the exact chances, and their laws for large counts."""

from math import comb, sqrt

import numpy as np
import pytest

from roadwatch.llm.draws import hypergeometric, split_sample


@pytest.mark.parametrize("good,bad,sample", [(5, 7, 4), (3, 2, 4), (1, 40, 20), (30, 30, 59)])
def test_small_draws_follow_the_exact_chances(good, bad, sample):
    rng, times = np.random.default_rng(1), 20_000
    found = np.bincount([hypergeometric(rng, good, bad, sample) for _ in range(times)], minlength=sample + 1)
    for k, n in enumerate(found.tolist()):
        chance = comb(good, k) * comb(bad, sample - k) / comb(good + bad, sample)
        assert abs(n - times * chance) <= 5 * sqrt(times * chance * (1 - chance)) + 1e-9


@pytest.mark.parametrize("good,bad,sample", [(10**9, 3 * 10**9, 2 * 10**9), (10**12, 10**12, 10**8), (7, 10**12, 5 * 10**11)])
def test_large_draws_have_the_right_mean_and_spread(good, bad, sample):
    rng, times = np.random.default_rng(2), 300
    found = np.array([hypergeometric(rng, good, bad, sample) for _ in range(times)], float)
    share, total = good / (good + bad), good + bad
    spread = sqrt(sample * share * (1 - share) * (total - sample) / (total - 1))
    assert abs(found.mean() - sample * share) < 5 * spread / sqrt(times)
    assert 0.8 * spread < found.std() < 1.2 * spread + 1e-9


def test_draws_without_a_choice():
    rng = np.random.default_rng(3)
    assert [hypergeometric(rng, *case) for case in ((0, 5, 3), (5, 0, 3), (5, 5, 0), (5, 5, 10), (0, 0, 0))] == [0, 3, 0, 5, 0]
    left = np.array([10**10, 0, 3, 10**11])
    taken = split_sample(rng, left, 10**10)
    assert taken.sum() == 10**10 and (taken <= left).all()
    assert split_sample(rng, left, int(left.sum())).tolist() == left.tolist()
