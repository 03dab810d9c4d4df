"""Views and the smaller recognition jobs against plain-Python versions on sf0.01."""

import collections

import pytest

from marklink import jobs
from tests import model
from tests.conftest import tables_dir
from tests.test_pipelines_model import BRACKETS, LONG_TEXT, DELIMS, distinct, truncate

FIELDS = ["company_name", "description", "company_intro", "products"]


@pytest.fixture(scope="module")
def base(spark):
    d = tables_dir("sf0.01")
    inp = jobs.Inputs(spark, d)
    lists = collections.defaultdict(set)
    for r in inp.word_lists.collect():
        lists[r.list_name].add(r.word)
    lexicon = {r.word: (r.tag, r.freq, r.layer) for r in inp.lexicon.collect()}
    return d, inp, lists, lexicon


def test_lexicon_views(spark, base):
    d, inp, lists, lexicon = base
    layers = collections.defaultdict(list)
    for r in inp.core.collect():
        first = r.tags[0] if r.tags else None
        layers[r.word].append((1, first.freq if first and first.freq is not None else 0, first.tag if first else None))
    for w in lists["place"]:
        layers[w].append((2, 1000, "ns"))
    for w in lists["brand_base"] | lists["brand_spaced"]:
        if len(w) > 1:
            layers[w].append((3, 1000, "bn"))
    for w in lists["company_masking"]:
        layers[w].append((4, 1000, "cn"))
    n_words = {w for w in lists["name_context"] if len(w) > 1}
    a_words = {w for w in lists["brand_ambiguous"] if len(w) > 1} - n_words
    adds = {"plain": set(), "products": a_words, "trader": a_words | n_words, "other_desc": a_words,
            "intro": set(), "name": n_words}

    def best(entries):
        layer, freq, tag = min(entries, key=lambda e: (-e[0], -e[1], e[2] is None, e[2] or ""))
        return tag, freq, layer

    expected = {}
    for view, added in adds.items():
        for w in set(layers) | added:
            entries = list(layers.get(w, []))
            if view == "intro" and w in a_words | n_words:
                entries = [e for e in entries if e[0] == 1]
            if w in added:
                entries.append((3, 1000, "bn"))
            if entries and w:
                expected[(view, w)] = best(entries)
    got = {(r.view, r.word): (r.tag, r.freq, r.layer) for r in inp.views.collect()}
    assert got == expected
    assert {w: v for (view, w), v in got.items() if view == "plain"} == lexicon


def test_token_jobs(spark, base):
    d, inp, lists, lexicon = base
    tok = model.Tokenizer({w: v[0] for w, v in lexicon.items()})
    profiles = {r.id: r for r in inp.profiles.collect()}
    tokens = {(i, f): tok(getattr(p, f)) for i, p in profiles.items() for f in FIELDS if getattr(p, f) is not None}
    rendered = {(r.id, r.field): (list(r.tagged), list(r.plain)) for r in jobs.render_tokens(spark, d).collect()}
    assert rendered == {k: ([f"{w}/{t or ''}" for w, t in v], [w for w, t in v if t != "w" and len(w) > 1])
                        for k, v in tokens.items()}
    merged = {r.id: (list(r.brands), list(r.fields)) for r in jobs.merge_brand_lists(spark, d).collect()}
    exp = {}
    for i in profiles:
        per = [(f, model.recognise(tokens[(i, f)])) for f in ["company_name", "description", "products", "company_intro"]
               if (i, f) in tokens]
        brands = distinct(b for _, bs in per for b in bs)
        if brands:
            exp[i] = (brands, [f for f, bs in per if bs])
    assert merged == exp
    amb = lists["brand_ambiguous"]
    trader = model.Tokenizer({r.word: r.tag for r in inp.views.where("view = 'trader'").collect()})
    counts = {}
    for i, p in profiles.items():
        for f in FIELDS:
            if getattr(p, f) is None:
                continue
            t = trader(getattr(p, f))
            for k, (w, _) in enumerate(t):
                if w in amb:
                    c = counts.setdefault((w, f), [0, set(), 0])
                    c[0] += 1
                    c[1].add(i)
                    c[2] += model.passes(t, k)
    got = {(r.word, r.field): (r.occurrences, r.companies, r.passed) for r in jobs.ambiguous_brand_usage(spark, d).collect()}
    assert got == {k: (a, len(b), c) for k, (a, b, c) in counts.items()} and got


def test_name_and_clause_jobs(spark, base):
    d, inp, lists, lexicon = base
    profiles = {r.id: r for r in inp.profiles.collect()}
    trader = model.Tokenizer({r.word: r.tag for r in inp.views.where("view = 'trader'").collect()})
    intro = model.Tokenizer({r.word: r.tag for r in inp.views.where("view = 'intro'").collect()})
    sole = {r.id: list(r.brands) for r in jobs.sole_name_brand(spark, d).collect()}
    exp = {}
    for i, p in profiles.items():
        if p.company_name is None:
            continue
        t = truncate(trader(BRACKETS.sub("", p.company_name)))
        exp[i] = model.recognise(t) if sum(x[1] == "bn" for x in t) == 1 else []
    assert sole == exp
    evidence = {r.id: (list(r.brands), r.abstract) for r in jobs.clause_evidence(spark, d).collect()}
    exp = {}
    for i, p in profiles.items():
        if p.company_intro is None:
            continue
        items = [(piece, model.recognise(intro(piece)))
                 for piece in DELIMS.split(LONG_TEXT.sub("", p.company_intro))
                 if any(c in piece for c in ("主营", "销售", "经销", "贸易", "代理", "维修", "经营", "售后服务",
                                             "批发", "战略合作", "合作伙伴"))]
        exp[i] = (distinct(b for _, bs in items for b in bs), "".join(x + "。" for x, bs in items if bs))
    assert evidence == exp
