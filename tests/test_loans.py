"""Loan-order jobs against plain-Python versions over the sample tables."""

import collections
import datetime as dt
import os
import unicodedata

import duckdb
import pytest

from marklink import jobs
from tests.conftest import tables_dir


def _norm(s):
    if s is None:
        return None
    s = unicodedata.normalize("NFKC", s)
    s = "".join(ch for ch in s if not (ch.isspace() or ch == "​"))
    return s.replace("有限责任公司", "有限公司")


def _rows(d, sql):
    con = duckdb.connect()
    for f in os.listdir(d):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(d, f)}')")
    return con.sql(sql).fetchall()


@pytest.fixture(scope="module")
def sample():
    d = tables_dir("sf0.01")
    orders = _rows(d, "SELECT DISTINCT order_id, company, apply_time, amount_cents, status FROM loan_order")
    latest = _rows(d, """SELECT id, company_name FROM (SELECT *, row_number() OVER (PARTITION BY id
                         ORDER BY updated_at DESC) rn FROM company_profile) WHERE rn = 1""")
    return d, orders, latest


def test_applicant_profile_link(spark, sample):
    d, orders, latest = sample
    by_norm = collections.defaultdict(set)
    for pid, name in latest:
        if name is not None:
            by_norm[_norm(name)].add(pid)
    got = {r.order_id: (r.profile_id, r.match_count) for r in jobs.applicant_profile_link(spark, d).collect()}
    assert len(got) == len({o[0] for o in orders})
    for oid, company, *_ in orders:
        ids = by_norm.get(_norm(company), set()) if company is not None else set()
        assert got[oid] == ((next(iter(ids)) if len(ids) == 1 else None), len(ids))


def test_applicant_daily_orders(spark, sample):
    d, orders, _ = sample
    expected = collections.defaultdict(lambda: [0, 0, 0])
    for oid, company, t, amount, status in orders:
        if company is None:
            continue
        key = (t.astimezone(dt.timezone.utc).date(), _norm(company))
        expected[key][0] += 1
        expected[key][1] += amount
        expected[key][2] += status.upper() == "APPROVED"
    got = {(r.day, r.applicant): [r.orders, r.amount_cents, r.approved]
           for r in jobs.applicant_daily_orders(spark, d).collect()}
    assert got == dict(expected)


def test_approx_daily_applicants(spark, sample):
    d, orders, _ = sample
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for oid, company, t, *_ in orders:
        day = t.astimezone(dt.timezone.utc).date()
        counts[day] += 1
        if company is not None:
            exact[day].add(_norm(company))
    got = {r.day: (r.applicants_approx, r.orders) for r in jobs.approx_daily_applicants(spark, d).collect()}
    assert set(got) == set(counts)
    for day, (approx, n) in got.items():
        true = len(exact[day])
        assert n == counts[day]
        if true <= 100:
            assert approx == true
        else:
            assert abs(approx - true) <= 0.02 * true


def test_segment_applicant_names_is_per_string(spark, sample):
    d, orders, _ = sample
    rows = jobs.segment_applicant_names(spark, d).collect()
    raw = _rows(d, "SELECT count(*) FROM loan_order")[0][0]
    assert len(rows) == raw
    seen = {}
    for r in rows:
        assert (r.name_words is None) == (r.company is None)
        if r.company is not None:
            assert seen.setdefault(r.company, r.name_words) == r.name_words


def test_brand_owner_links(spark):
    d = tables_dir("sf0.01")
    curated = {(r.brand_id, r.company_name, r.brand_name) for r in jobs.build_brand_dictionary(spark, d).collect()}
    by_norm = collections.defaultdict(set)
    for r in jobs.latest_profiles(spark, d).collect():
        if r.company_name is not None:
            by_norm[_norm(r.company_name)].add(r.id)
    sellers = collections.defaultdict(set)
    for r in jobs.company_brand_edges(spark, d).collect():
        sellers[r.brand].add(r.id)
    expected = set()
    for bid, owner, word in curated:
        ids = by_norm.get(_norm(owner), set()) if owner is not None else set()
        pid = next(iter(ids)) if len(ids) == 1 else None
        expected.add((bid, word, owner, pid, len(ids), len(sellers[word] - {pid})))
    got = {tuple(r) for r in jobs.brand_owner_links(spark, d).collect()}
    assert got == expected and any(e[3] is not None for e in expected)


def test_applicant_sellers_and_exposure(spark, sample):
    d, orders, latest = sample
    link = {r.order_id: r.profile_id for r in jobs.applicant_profile_link(spark, d).collect()}
    sellers = {r.id: list(r.sell_brands) for r in jobs.brand_sellers(spark, d).collect()}
    by_order = {o[0]: o for o in orders}
    expected = {oid: (pid, by_order[oid][2], by_order[oid][3], sellers[pid])
                for oid, pid in link.items() if pid is not None and pid in sellers}
    got = {r.order_id: (r.profile_id, r.apply_time, r.amount_cents, list(r.sell_brands))
           for r in jobs.applicant_seller_brands(spark, d).collect()}
    assert got.keys() == expected.keys()
    for k, (pid, t, amount, brands) in expected.items():
        g = got[k]
        assert (g[0], g[2], g[3]) == (pid, amount, brands)
        assert g[1].replace(tzinfo=None) == t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    per_brand = collections.defaultdict(lambda: [set(), set(), 0])
    for oid, (pid, _, amount, brands) in expected.items():
        for b in brands:
            per_brand[b][0].add(oid)
            per_brand[b][1].add(pid)
            per_brand[b][2] += amount
    exposure = {r.brand: (r.orders, r.applicants, r.amount_cents) for r in jobs.applicant_brand_exposure(spark, d).collect()}
    assert exposure == {b: (len(o), len(p), a) for b, (o, p, a) in per_brand.items()}
