"""Near-duplicate introductions against an all-pairs comparison."""

import itertools

from marklink import jobs
from tests.conftest import tables_dir


def _shingles(t, k=5):
    return {t[i:i + k] for i in range(max(len(t) - k + 1, 1))}


def test_near_duplicate_intros(spark):
    d = tables_dir("sf0.01")
    intros = {r.id: r.company_intro for r in jobs.latest_profiles(spark, d).collect()
              if r.company_intro is not None and len(r.company_intro) >= 50}
    sets = {i: _shingles(t) for i, t in intros.items()}
    true = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            true[(a, b)] = j
    got = {(r.id_a, r.id_b): r.similarity for r in jobs.near_duplicate_intros(spark, d).collect()}
    assert true
    assert set(got) <= set(true)
    assert len(set(got) & set(true)) >= 0.9 * len(true)
    for k, v in got.items():
        assert abs(v - true[k]) < 1e-12
