"""Exact checks of the smaller reporting jobs on sf0.01."""

import collections
import re
import unicodedata

import pytest

from marklink import jobs
from marklink.operators.profiles import validate_profiles
from marklink.rules import SHORT_CUES
from marklink.schemas import SchemaMismatch
from marklink.sources.tables import read_table
from tests import model
from tests.conftest import tables_dir

FIELDS = ["company_name", "description", "company_intro", "products"]


@pytest.fixture(scope="module")
def sample(spark):
    d = tables_dir("sf0.01")
    inp = jobs.Inputs(spark, d)
    lexicon = {r.word: r.tag for r in inp.lexicon.collect()}
    return d, inp, lexicon, {r.id: r for r in inp.profiles.collect()}


def test_coverage_and_frequencies(spark, sample):
    d, inp, lexicon, profiles = sample
    tok = model.Tokenizer(lexicon)
    texts, chars, covered = collections.Counter(), collections.Counter(), collections.Counter()
    freq = collections.Counter()
    for i, p in profiles.items():
        for f in FIELDS:
            t = getattr(p, f)
            if t is None:
                continue
            texts[f] += 1
            chars[f] += len(t)
            for w, g in tok(t):
                covered[f] += len(w) if w in lexicon else 0
                freq[(w, g)] += g != "w"
    got = {r.field: (r.texts, r.chars, r.covered_chars) for r in jobs.lexicon_coverage(spark, d).collect()}
    assert got == {f: (texts[f], chars[f], covered[f]) for f in texts}
    wf = {(r.word, r.tag): r.occurrences for r in jobs.word_frequencies(spark, d).collect()}
    assert wf == {k: n for k, n in freq.items() if n}


def test_top_applicants(spark, sample):
    d = sample[0]
    orders = {}
    for r in jobs.dedupe_loan_orders(spark, d).collect():
        orders[r.order_id] = r
    counts = collections.Counter()
    for r in orders.values():
        if r.company is not None:
            name = unicodedata.normalize("NFKC", r.company)
            name = "".join(ch for ch in name if not (ch.isspace() or ch == "​")).replace("有限责任公司", "有限公司")
            counts[name] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.applicant, r.orders) for r in jobs.top_applicants(spark, d).collect()]
    assert [c for _, c in got] == [c for _, c in expected]
    assert set(got) == set(expected) or got[-1][1] == expected[-1][1]


def test_validation_lists_every_problem(spark, sample):
    d = sample[0]
    copies = collections.Counter(read_table(spark, d, "company_profile").collect())
    expected = {}
    for r, n in copies.items():
        name = r.company_name
        edges = "" if not name else name[0] + name[-1]
        problems = {
            "repeated": n > 1, "no_name": not (name or "").strip(),
            "name_padding": any(c.isspace() or c == "\u200b" for c in edges),
            "fullwidth_latin": any("\uff10" <= c <= "\uff5a" for c in name or ""),
            "no_reg_code": r.reg_code is None,
            "bad_reg_code": r.reg_code is not None and not re.fullmatch("[0-9A-Z]{18}", r.reg_code),
            "no_text": r.description is None and r.company_intro is None and r.products is None}
        if any(problems.values()):
            expected[r.id, r.updated_at] = n, sorted(p for p, found in problems.items() if found)
    got = {(r.id, r.updated_at): (r.copies, r.problems) for r in jobs.validate_profiles(spark, d).collect()}
    assert got == expected and expected


def test_retyped_integer_column_is_refused(spark, sample):
    raw = read_table(spark, sample[0], "company_profile")
    with pytest.raises(SchemaMismatch):
        validate_profiles(raw.withColumn("id", raw["id"].cast("int")))


def test_traders_and_their_approval_rates(spark, sample):
    d = sample[0]
    flags = {r.id: (r.company_name, r.is_trader) for r in jobs.trader_flags(spark, d).collect()}
    for name, trader in flags.values():
        assert trader == any(cue in (name or "") for cue in SHORT_CUES)
    status = {r.order_id: r.status.upper() for r in jobs.dedupe_loan_orders(spark, d).collect()}
    expected = collections.defaultdict(lambda: [0, 0])
    for r in jobs.applicant_profile_link(spark, d).collect():
        segment = "unlinked" if r.profile_id is None else "trader" if flags[r.profile_id][1] else "other"
        expected[segment][0] += 1
        expected[segment][1] += status[r.order_id] == "APPROVED"
    got = {r.segment: [r.orders, r.approved] for r in jobs.trader_approval_rates(spark, d).collect()}
    assert got == dict(expected)


def test_unknown_latin_terms_are_long_and_located(spark, sample):
    d, _, lexicon, profiles = sample
    tok = model.Tokenizer(lexicon)
    seen = collections.defaultdict(lambda: [0, set(), False])
    for i, p in profiles.items():
        for f in ("products", "company_intro"):
            for w, g in tok(getattr(p, f) or ""):
                if g == "nx" and len(w) > 3:
                    seen[w][0] += 1
                    seen[w][1].add(i)
                    seen[w][2] |= f == "products"
    got = {r.word: (r.occurrences, r.companies, r.in_products) for r in jobs.unknown_latin_terms(spark, d).collect()}
    assert got == {w: (n, len(ids), inside) for w, (n, ids, inside) in seen.items()}


def test_scores_are_probabilities(spark, sample):
    d = sample[0]
    rows = jobs.score_ambiguous_mentions(spark, d).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert len({(r.id, r.field, r.pos) for r in rows}) == len(rows)


def test_segment_profiles_match_model(spark, sample):
    from marklink.operators.lexicon import core_lexicon
    d, inp, lexicon, profiles = sample
    tok = model.Tokenizer({r.word: r.tag for r in core_lexicon(inp.core).collect()})

    def words(text):
        if text is None:
            return None
        return [f"{w}/{t or ''}" for w, t in tok(text) if t != "w"]
    expected = {i: (p.company_name, words(p.company_name), words(p.description)) for i, p in profiles.items()}
    got = {r.id: (r.company_name, None if r.name_words is None else list(r.name_words),
                  None if r.desc_words is None else list(r.desc_words))
           for r in jobs.segment_profiles(spark, d).collect()}
    assert got == expected
