import itertools

import numpy as np
import pytest

from marklink.llm import setsketch
from marklink.llm.near_duplicates import near_duplicates


def shingles(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_groups_equal_those_of_all_pairs(odd, texts):
    for size, percent in ((3, 85), (5, 80)):
        sets = {i: shingles(t, size) for i, t in texts.items()}
        group = {i: i for i in sets}
        for a, b in itertools.combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(odd, size, percent).collect()}
        assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
        assert group[1] == group[2] == 0 and group[9] == 8


def test_sketches_merge_and_estimate_similarity():
    values = np.random.Generator(np.random.PCG64(1)).integers(1, 2**63, 4000, dtype=np.uint64)
    a, b = values[:3000], values[1000:]  # half of all elements in common
    whole = setsketch.sketch(values)
    assert (setsketch.merge(setsketch.sketch(a), setsketch.sketch(b)) == whole).all()
    one, other = setsketch.sketch(a), setsketch.sketch(b)[None]
    size = np.array([3000.0])
    assert setsketch.at_least(one, 3000, other, size, 0.35)[0]
    assert not setsketch.at_least(one, 3000, other, size, 0.65)[0]


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95])
def test_similar_sets_share_a_band(percent):
    pick = np.random.default_rng(percent)
    lost = 0
    for _ in range(20):
        a = pick.integers(0, 2**16, (1000, setsketch.REGISTERS), dtype=np.uint16)
        b = np.where(pick.random(a.shape) < percent / 100, a, a ^ np.uint16(1))
        size = setsketch.band_size(percent / 100)
        lost += int((setsketch.bands(a, size) != setsketch.bands(b, size)).all(axis=1).sum())
    assert lost <= 5  # of 20,000
