"""Relations between companies, brands and loan orders against plain-Python versions. All small inputs are made up."""

import collections
import datetime as dt
import random
from fractions import Fraction

import pytest

from marklink import jobs
from marklink.operators import curation, related
from tests.conftest import tables_dir
from tests.test_loans import _rows


def plain_related(sellers, n=10):
    count = collections.Counter(b for own in sellers.values() for b in own)
    weight = {b: 10**9 // c for b, c in count.items()}
    total = lambda brands: sum(weight[b] for b in brands)
    rows = set()
    for a, own in sellers.items():
        scores = [(-Fraction(total(own & other), total(own | other)), b) for b, other in sellers.items() if a != b and own & other]
        for place, (score, b) in enumerate(sorted(scores)[:n], 1):
            rows.add((a, place, b, float(-score), tuple(sorted(own & sellers[b]))))
    return rows


@pytest.mark.parametrize("most_brands", [2, 10])
def test_related_companies_with_a_brand_that_most_sell(spark, most_brands):
    pick = random.Random(4)
    sellers = {k: {f"b{int(pick.paretovariate(0.9))}" for _ in range(pick.randint(1, 5))} for k in range(250)}
    for own in list(sellers.values())[::2]:
        own.add("common")
    rows = spark.createDataFrame([(k, list(v)) for k, v in sellers.items()], "id long, sell_brands array<string>")
    got = {(r.id, r.position, r.related_id, r.score, tuple(r.shared_brands)) for r in related.related_companies(rows, most_brands=most_brands).collect()}
    assert got == plain_related(sellers)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_brand_name_imitations(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("aAb云") for _ in range(pick.randint(1, 5)))
    listed = {word() for _ in range(60)}
    rows = [(k, pick.choice((None, "p", "q", "r")), pick.choice((" ", "")) + (pick.choice(sorted(listed)) if k % 4 == 0 else word()) + pick.choice(("\t", ""))) for k in range(400)]
    got = {tuple(r) for r in curation.brand_name_imitations(
        spark.createDataFrame(rows + rows[:9], "id long, company_name string, name string"), spark.createDataFrame([(w,) for w in listed], "word string")).collect()}
    owners = collections.defaultdict(set)
    for _, owner, name in rows:
        if owner:
            owners[name.strip()].add(owner)
    expected = {(n, b, len(own - owners[b])) for n, own in list(owners.items()) for b in listed
                if len(n) > 2 and len(b) > 2 and n not in listed and one_edit(n.lower(), b.lower()) and own - owners[b]}
    assert got == expected and len(got) > 50


def test_near_duplicate_groups(spark):
    d = tables_dir("sf0.1")
    intros = dict(_rows(d, """SELECT id, company_intro FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) rn
                              FROM company_profile) WHERE rn = 1 AND length(company_intro) >= 50"""))
    groups = {r.id: (r.group_id, r.size) for r in jobs.duplicate_intro_groups(spark, d).collect()}
    pairs = {(r.id_a, r.id_b) for r in jobs.near_duplicate_intros(spark, d).collect()}
    together = sum(groups.get(a, (a,))[0] == groups.get(b, (b,))[0] for a, b in pairs)
    assert len(pairs) > 20 and together >= 0.9 * len(pairs)
    members = collections.defaultdict(list)
    for i, (g, _) in groups.items():
        members[g].append(i)
    assert all(min(own) == g and {groups[i][1] for i in own} == {len(own)} for g, own in members.items())
    sets = {i: {intros[i][k:k + 5] for k in range(len(intros[i]) - 4)} for i in groups}
    for own in members.values():
        reached, rest = own[:1], set(own[1:])
        for a in reached:
            near = {b for b in rest if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
            reached += near
            rest -= near
        assert not rest


def test_confirmed_sellers(spark):
    d = tables_dir("sf0.01")
    from marklink.functions import tokens as tk
    from marklink.operators.tokenize import tokenize
    listings = _rows(d, "SELECT DISTINCT listing_id, company_id, title, listed_at FROM product_listing WHERE title IS NOT NULL")
    titles = spark.createDataFrame([(t,) for t in {r[2] for r in listings}], "title string")
    view = jobs.Inputs(spark, d).view("products")
    named = {r.title: set(r.b) for r in tokenize(titles.select("title", titles.title.alias("t")), ["title"], "t", view)
             .select("title", tk.recognise("tokens", "tag_or_word").alias("b")).collect()}
    expected = {(r.id, r.brand): [True, []] for r in jobs.company_brand_edges(spark, d).collect()}
    for _, company, title, at in listings:
        for b in named[title]:
            expected.setdefault((company, b), [False, []])[1].append(at)
    got = {(r.id, r.brand): [r.claimed, r.listings] for r in jobs.confirmed_sellers(spark, d).collect()}
    assert got == {k: [claimed, len(at)] for k, (claimed, at) in expected.items()}


def test_brand_as_location(spark):
    from tests.model import Tokenizer
    d = tables_dir("sf0.01")
    tokenizer = Tokenizer({r.word: r.tag for r in jobs.compose_lexicon(spark, d).collect()})
    expected = {}
    for r in jobs.strip_brackets(spark, d).where("company_name is not null").collect():
        toks = tokenizer(r.company_name)
        first = next((k for k, t in enumerate(toks) if t[1] == "nis"), len(toks))
        after = toks[first + 1:]
        whole = sum(t[1] == "nis" and t[0] != "专卖店" for t in toks) < 2 or not after
        brands = [w for w, tag in after if tag == "bn"]
        if brands and not (whole and any(w == "专卖店" for w, _ in after)):
            expected[r.id] = (r.company_name, brands)
    assert {r.id: (r.company_name, r.dropped_brands) for r in jobs.brand_as_location(spark, d).collect()} == expected and expected
