"""The seller and mention jobs against plain-Python versions over a whole sample table."""

import re

import pytest

from marklink import jobs
from marklink.functions.text import _cue_bracket_pattern
from marklink.rules import CLAUSE_DELIMITERS, HAN_CLASS, LONG_CUES, SHORT_CUES
from tests import model
from tests.conftest import tables_dir

BRACKETS = re.compile(r"\([^\n)]*\)|（[^\n）]*）|【[^\n】]*】")
CUE_BRACKETS = re.compile(_cue_bracket_pattern(SHORT_CUES))
LONG_TEXT = re.compile(_cue_bracket_pattern(SHORT_CUES) + f"|<[^>{HAN_CLASS}]*>")
DELIMS = re.compile("[" + re.escape(CLAUSE_DELIMITERS) + "]")


def _list(v):
    return list(v) if v is not None else None


def distinct(xs):
    return list(dict.fromkeys(xs))


def truncate(tokens):
    counted = [t for t in tokens if t[1] == "nis" and t[0] != "专卖店"]
    if len(counted) > 1:
        cut = next(i for i, t in enumerate(tokens) if t[1] == "nis")
        return tokens[:cut + 1]
    return tokens


def clause_items(text, cues, tok):
    items = []
    for pos, piece in enumerate(DELIMS.split(text), 1):
        if any(c in piece for c in cues):
            items.append((piece, model.recognise(tok(piece))))
    return distinct(b for _, bs in items for b in bs), "".join(p + "。" for p, bs in items if bs)


def seller_row(p, tok):
    n = BRACKETS.sub("", p.company_name) if p.company_name is not None else None
    trader = n is not None and any(c in n for c in SHORT_CUES)
    d = CUE_BRACKETS.sub("", p.description) if p.description is not None else None
    intro = LONG_TEXT.sub("", p.company_intro) if p.company_intro is not None else None
    prod = distinct(model.recognise(tok["products"](p.products))) if p.products is not None else []
    if trader:
        name_t = truncate(tok["trader"](n))
        name_b = model.recognise(name_t) if sum(t[1] == "bn" for t in name_t) == 1 else []
        desc = distinct(name_b + (model.recognise(tok["trader"](d)) if d is not None else []))
        desc_abs = ""
    elif d is not None:
        desc, desc_abs = clause_items(d, SHORT_CUES, tok["other_desc"])
    else:
        desc, desc_abs = [], ""
    intro_b, intro_abs = clause_items(intro, LONG_CUES, tok["intro"]) if intro is not None else ([], "")
    sell = distinct(prod + desc + intro_b)
    return (n, desc_abs, p.products, intro_abs, sell, prod, intro_b, desc) if sell else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(spark, request):
    d = tables_dir(request.param)
    inp = jobs.Inputs(spark, d)
    views = {}
    for r in inp.views.collect():
        views.setdefault(r.view, {})[r.word] = r.tag
    tok = {v: model.Tokenizer(words) for v, words in views.items()}
    return d, inp.profiles.collect(), tok


def test_brand_sellers_match_model(spark, data):
    d, profiles, tok = data
    expected = {}
    for p in profiles:
        row = seller_row(p, tok)
        if row:
            expected[p.id] = row
    got = {r.id: (r.company_name, r.desc_abstract, r.products, r.intro_abstract, list(r.sell_brands),
                  list(r.sell_brands_in_product), list(r.sell_brands_in_intro), list(r.sell_brands_in_desc))
           for r in jobs.brand_sellers(spark, d).collect()}
    assert len(expected) > 100
    assert got == expected


def test_brand_mentions_match_model(spark, data):
    d, profiles, tok = data
    plain = tok["plain"]
    expected = {}
    for p in profiles:
        n = BRACKETS.sub("", p.company_name) if p.company_name is not None else None
        fields = {"name": truncate(plain(n)) if n is not None else None,
                  "desc": plain(p.description) if p.description is not None else None,
                  "product": plain(p.products) if p.products is not None else None,
                  "intro": plain(p.company_intro) if p.company_intro is not None else None}
        brands = {k: distinct(model.recognise(v)) if v else [] for k, v in fields.items()}
        words = {k: [f"{w}/{t or ''}" for w, t in v] if v else None for k, v in fields.items()}
        if any(brands.values()):
            expected[p.id] = (n, words["name"], words["desc"], words["product"], words["intro"],
                              brands["name"], brands["desc"], brands["product"], brands["intro"])
    got = {}
    for r in jobs.brand_mentions(spark, d).collect():
        got[r.id] = (r.company_name, _list(r.name_words), _list(r.desc_words), _list(r.products_words),
                     _list(r.intro_words), list(r.brand_in_name), list(r.brand_in_desc),
                     list(r.brand_in_product), list(r.brand_in_intro))
    assert len(expected) > 100
    assert got == expected


BLANK_ASCII = re.compile(r"\([^\n]*\)")
BLANK_WIDE = re.compile(r"（[^\n]*）")


def trim(tokens):
    keep = [i for i, (w, t) in enumerate(tokens) if not (t == "w" or (len(w) > 1 and t != "bn"))]
    return tokens[keep[0]:keep[-1] + 1] if keep else []


def test_name_keywords_match_model(spark, data):
    d, profiles, tok = data
    expected = {}
    for p in profiles:
        if p.company_name is None:
            continue
        n = BLANK_WIDE.sub(" ", BLANK_ASCII.sub(" ", p.company_name))
        t = tok["name"](n)
        core = trim(t)
        if sum(x[1] == "bn" for x in core) == 1 and sum(len(x[0]) > 1 for x in core) <= 1:
            expected[p.id] = ([f"{w}/{g or ''}" for w, g in t], [f"{w}/{g or ''}" for w, g in core],
                              "".join(w for w, _ in core))
    got = {r.id: (list(r.name_words), list(r.key_words), r.id_word) for r in jobs.name_keywords(spark, d).collect()}
    assert expected and got == expected


def test_lookalike_names_match_model(spark, data):
    d, profiles, tok = data
    expected = {}
    for p in profiles:
        if p.company_name is None:
            continue
        t = tok["plain"](BRACKETS.sub("", p.company_name))
        for i, (w, g) in enumerate(t):
            if g != "bn" or model.passes(t, i):
                continue
            prev = t[i - 1] if i > 0 else None
            nxt = t[i + 1] if i + 1 < len(t) else None
            reasons = set()
            for nb in (prev, nxt):
                if nb is None:
                    continue
                if nb[1] == "nrf":
                    reasons.add("nrf")
                exempt = nb[1] in model.ESCAPE_TAGS and nb[0] in model.ESCAPE_WORDS
                if len(nb[0]) == 1 and not exempt:
                    reasons.add("single_char")
            look = (prev[0] if prev and model.vetoes(prev) else "") + w + (nxt[0] if nxt and model.vetoes(nxt) else "")
            expected[(p.id, i + 1)] = (w, look, sorted(reasons))
    got = {(r.id, r.pos): (r.brand, r.lookalike, list(r.reasons)) for r in jobs.lookalike_names(spark, d).collect()}
    assert expected and got == expected


def test_registry_to_sellers_matches_model(spark):
    d = tables_dir("sf0.01")
    inp = jobs.Inputs(spark, d)
    views = {}
    for r in jobs.registry_to_sellers_views(inp, jobs.build_brand_dictionary(spark, d)).collect():
        views.setdefault(r.view, {})[r.word] = r.tag
    tok = {v: model.Tokenizer(words) for v, words in views.items()}
    expected = {}
    for p in inp.profiles.collect():
        row = seller_row(p, tok)
        if row:
            expected[p.id] = row
    got = {r.id: (r.company_name, r.desc_abstract, r.products, r.intro_abstract, list(r.sell_brands),
                  list(r.sell_brands_in_product), list(r.sell_brands_in_intro), list(r.sell_brands_in_desc))
           for r in jobs.registry_to_sellers(spark, d).collect()}
    assert expected and got == expected
