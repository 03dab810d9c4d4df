"""Registry curation against a plain-Python version over a whole sample registry."""

import collections
import re

import pytest

from marklink import jobs
from marklink.operators.lexicon import core_lexicon
from tests import model
from tests.conftest import tables_dir

HAN = re.compile("[一-龥·]+")
OTHER = re.compile("[^一-龥]+")


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def registry(spark, request):
    d = tables_dir(request.param)
    inp = jobs.Inputs(spark, d)
    lists = collections.defaultdict(set)
    for r in inp.word_lists.collect():
        lists[r.list_name].add(r.word)
    tags = collections.defaultdict(list)
    for r in inp.core.orderBy("line_no").collect():
        tags[r.word].extend(t.tag for t in r.tags)
    core_tok = model.Tokenizer({r.word: r.tag for r in core_lexicon(inp.core).collect()})
    brands = [(r.id, r.company_name, r.name) for r in inp.table("brand").collect()]
    supplement = [(r.brand_id, r.company_name, r.brand_supplement_name)
                  for r in inp.table("brand_supplement").collect()]
    return d, lists, tags, core_tok, brands, supplement


def curate(lists, tags, core_tok, brands):
    screened = []
    for bid, owner, name in brands:
        if name is None:
            continue
        if name in lists["keep_whole"]:
            cands = [("whole", name)]
        else:
            cands = [("han", x) for x in HAN.findall(name)] + [("other", x) for x in OTHER.findall(name)]
        for pos, (kind, c) in enumerate(cands, 1):
            if kind == "han" and c in lists["block_han"] | lists["block_internet"]:
                continue
            if kind == "other" and (not (len(c) > 3 or c in lists["short_other"]) or c in lists["block_other"]):
                continue
            screened.append((bid, owner, pos, kind, c))
    resolved = []
    for bid, owner, pos, kind, b in screened:
        if kind != "han":
            continue
        inside = owner is not None and b in owner
        if len(b) < 2:
            continue
        if len(b) > 2:
            resolved.append((bid, owner, pos, b, False))
        elif b not in tags:
            continue
        elif b in lists["short_han"] or (inside and {"nz", "ntc"} & set(tags[b])):
            resolved.append((bid, owner, pos, b, False))
        elif inside:
            tail = core_tok(owner[owner.index(b) + 2:])
            if tail and tail[0][1] != "w":
                resolved.append((bid, owner, pos, b + tail[0][0], True))
    first_change = {}
    for bid, _, pos, _, c in resolved:
        if c:
            first_change[bid] = min(first_change.get(bid, pos), pos)
    resolved = [(bid, o, p, w, bid in first_change and p >= first_change[bid]) for bid, o, p, w, _ in resolved]
    rest = [(bid, o, p, c, kind == "other" and bid in first_change)
            for bid, o, p, kind, c in screened if kind in ("other", "whole")]
    valid = [r for r in resolved + rest
             if r[3] not in lists["block_han"] and not re.fullmatch(r"[0-9]+", r[3])
             and not re.fullmatch(r"[A-Za-z0-9]{2}", r[3])]
    owners = collections.defaultdict(set)
    for bid, o, p, w, c in valid:
        owners[w].add(o)
    shared = {(bid, o, w, w in tags, c) for bid, o, p, w, c in valid if len(owners[w]) <= 2}
    return screened, resolved, valid, shared


def test_curation_chain_matches_model(spark, registry):
    d, lists, tags, core_tok, brands, supplement = registry
    screened, resolved, valid, shared = curate(lists, tags, core_tok, brands)
    got_screened = sorted(tuple(r) for r in jobs.screen_candidates(spark, d).collect())
    assert got_screened == sorted(screened)
    got_resolved = sorted(tuple(r) for r in jobs.resolve_short_brands(spark, d).collect())
    assert got_resolved == sorted(resolved)
    if d.endswith("sf0.1"):
        assert any(r[4] for r in resolved)
    got_valid = sorted(tuple(r) for r in jobs.drop_invalid_brands(spark, d).collect())
    assert got_valid == sorted(valid)
    got_shared = {tuple(r) for r in jobs.drop_shared_brands(spark, d).collect()}
    assert got_shared == shared
    built = {tuple(r) for r in jobs.build_brand_dictionary(spark, d).collect()}
    assert built == shared | {(b, o, w, False, True) for b, o, w in supplement}
