import numpy as np
import pytest

from geotide.llm.shingles import similarity_keys


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_the_keys_they_need(percent):
    random = np.random.default_rng(5)
    for _ in range(4000):
        x = int(random.integers(1, 120))
        y = int(random.integers(x, x * 100 // percent + 1))
        least = -(-percent * (x + y) // (100 + percent))  # smallest intersection that still links them
        if least > x:
            continue
        pool = random.integers(0, 2**64, x + y - least, np.uint64)
        a, b = np.sort(pool[:x]), np.sort(np.concatenate([pool[:least], pool[x:]]))
        mine, other = ({band: (need, set(keys.tolist())) for band, need, keys in similarity_keys(s, percent)} for s in (a, b))
        shared = {band: len(mine[band][1] & other[band][1]) for band in mine.keys() & other.keys()}
        assert any(n >= max(mine[band][0], other[band][0]) for band, n in shared.items()), (x, y, shared)


def test_a_set_of_one_element_has_keys():
    assert all(len(keys) for _, _, keys in similarity_keys(np.array([7], np.uint64), 80))
