"""The nearest of many centres, found by ranks and measured in full where ranks are too close."""

import time

import numpy as np
import pytest

from clustrum.operators.many_kmeans import nearest_of


def _by_differences(x, centers):
    sq = np.zeros((len(x), len(centers)))
    for i in range(x.shape[1]):
        sq += (x[:, i:i + 1] - centers[:, i]) ** 2
    return sq.argmin(1), sq.min(1)


@pytest.mark.parametrize("scale, shift", [(1.0, 0.0), (1e-3, 1e4), (1e25, 0.0)])
def test_ranks_find_exactly_the_nearest_centre(scale, shift):
    x = np.random.default_rng(3).normal(size=(3000, 5)) * scale + shift
    centers = x[:150].copy()
    centers[9] = centers[4]            # a tie
    centers[20] = centers[21] + 1e-12 * scale
    centers[30] = 1e9 * (scale + 1)    # a centre far away
    x[1000] = (centers[1] + centers[2]) / 2
    index, distance = nearest_of(x, centers)
    want, least = _by_differences(x, centers)
    assert (index == want).all() and (distance == least).all()


def test_many_centres_cost_less_than_all_differences():
    x = np.random.default_rng(4).normal(size=(40_000, 5))

    def seconds(f):
        times = []
        for _ in range(3):
            start = time.process_time()
            f(x, x[:1000])
            times.append(time.process_time() - start)
        return min(times)

    assert seconds(nearest_of) < seconds(_by_differences)
