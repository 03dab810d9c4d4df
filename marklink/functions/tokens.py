"""Column expressions over token arrays ``array<struct<word, tag>>``.

All of them are higher-order array functions evaluated in the JVM. Neighbour tests
use ``get(tokens, i ± 1)``, which returns NULL past either end, so a missing
neighbour never vetoes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marklink.rules import (
    BRAND_TAG, ESCAPE_TAGS, ESCAPE_WORDS, ORG_SUFFIX_TAG, PERSON_TAG, PUNCT_TAG,
    BRANCH_EXEMPT_SUFFIXES,
)

POLICIES = ("tag_and_word", "tag_or_word", "punct_only")


def _is_tag(token: Column, tag: str) -> Column:
    return F.coalesce(token["tag"] == F.lit(tag), F.lit(False))


def _tag_in(token: Column, tags: Iterable[str]) -> Column:
    return F.coalesce(token["tag"].isin(*tags), F.lit(False))


def _word_in(token: Column, words: Iterable[str]) -> Column:
    return F.coalesce(token["word"].isin(*words), F.lit(False))


def render_tagged(tokens: Column) -> Column:
    """Each token as ``word/tag``; a token without a tag gives ``word/``."""
    return F.transform(tokens, lambda t: F.concat(t["word"], F.lit("/"), F.coalesce(t["tag"], F.lit(""))))


def render_plain(tokens: Column) -> Column:
    """Bare words of tokens not tagged ``w`` and longer than one character."""
    kept = F.filter(tokens, lambda t: ~_is_tag(t, PUNCT_TAG) & (F.length(t["word"]) > 1))
    return F.transform(kept, lambda t: t["word"])


def drop_tags(tokens: Column, tags: Iterable[str] = (PUNCT_TAG,)) -> Column:
    tags = tuple(tags)
    return F.filter(tokens, lambda t: ~_tag_in(t, tags))


def words(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: t["word"])


def neighbour_reasons(neighbour: Column, policy: str = "tag_and_word",
                      escape_tags: Iterable[str] = ESCAPE_TAGS,
                      escape_words: Iterable[str] = ESCAPE_WORDS) -> tuple[Column, Column]:
    """``(nrf, single_char)``: whether a neighbour vetoes for either reason."""
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy}")
    escape_tags, escape_words = tuple(escape_tags), tuple(escape_words)
    present = neighbour.isNotNull()
    one_char = F.coalesce(F.length(neighbour["word"]) == 1, F.lit(False))
    if policy == "tag_and_word":
        exempt = _tag_in(neighbour, escape_tags) & _word_in(neighbour, escape_words)
    elif policy == "tag_or_word":
        exempt = _tag_in(neighbour, escape_tags) | _word_in(neighbour, escape_words)
    else:
        exempt = _is_tag(neighbour, PUNCT_TAG)
    nrf = present & _is_tag(neighbour, PERSON_TAG) if policy != "punct_only" else F.lit(False)
    single = present & one_char & ~exempt
    return nrf, single


def passes_rule(tokens: Column, token: Column, i: Column, policy: str = "tag_and_word",
                escape_tags: Iterable[str] = ESCAPE_TAGS,
                escape_words: Iterable[str] = ESCAPE_WORDS) -> Column:
    """Whether the token at 0-based ``i`` survives the neighbour veto."""
    vetoes = []
    for n in (F.get(tokens, i - 1), F.get(tokens, i + 1)):
        nrf, single = neighbour_reasons(n, policy, escape_tags, escape_words)
        vetoes.append(nrf | single)
    unvetoed = ~(vetoes[0] | vetoes[1])
    if policy == "punct_only":
        return unvetoed
    ascii_letters = F.coalesce(token["word"].rlike(r"\A[A-Za-z]+\z"), F.lit(False))
    return ascii_letters | unvetoed


def recognise(tokens: Column, policy: str = "tag_and_word", require_brand_tag: bool = True,
              escape_tags: Iterable[str] = ESCAPE_TAGS,
              escape_words: Iterable[str] = ESCAPE_WORDS) -> Column:
    """Words of brand tokens that no neighbour vetoes, in order, repeats kept."""
    def keep(t: Column, i: Column) -> Column:
        ok = passes_rule(tokens, t, i, policy, escape_tags, escape_words)
        return (_is_tag(t, BRAND_TAG) & ok) if require_brand_tag else ok
    return F.transform(F.filter(tokens, keep), lambda t: t["word"])


def first_position(tokens: Column, predicate) -> Column:
    """1-based position of the first token satisfying ``predicate``; 0 when none."""
    return F.array_position(F.transform(tokens, predicate), True)


def truncate_branch(tokens: Column, exempt: Iterable[str] = BRANCH_EXEMPT_SUFFIXES) -> Column:
    """Cut a name after its first organisation suffix when it holds a branch.

    A name is a branch when it has more than one suffix token other than the
    exempt ones; the cut is made at the first suffix of any kind.
    """
    exempt = tuple(exempt)
    counted = F.size(F.filter(tokens, lambda t: _is_tag(t, ORG_SUFFIX_TAG) & ~_word_in(t, exempt)))
    cut = first_position(tokens, lambda t: _is_tag(t, ORG_SUFFIX_TAG))
    return F.when(counted > 1, F.slice(tokens, 1, cut)).otherwise(tokens)


def count_tag(tokens: Column, tag: str = BRAND_TAG) -> Column:
    return F.size(F.filter(tokens, lambda t: _is_tag(t, tag)))


def sole_brand(tokens: Column, policy: str = "tag_and_word") -> Column:
    """Brands of ``tokens`` when exactly one token is a brand, else ``[]``."""
    return F.when(count_tag(tokens) == 1, recognise(tokens, policy)) \
        .otherwise(F.array().cast("array<string>"))


def _generic(t: Column, generic_tags: Iterable[str] | None) -> Column:
    long_word = F.length(t["word"]) > 1
    if generic_tags is None:
        second = long_word & ~_is_tag(t, BRAND_TAG)
    else:
        second = long_word & _tag_in(t, tuple(generic_tags))
    return _is_tag(t, PUNCT_TAG) | F.coalesce(second, F.lit(False))


def trim_core(tokens: Column, generic_tags: Iterable[str] | None = None) -> Column:
    """Strip generic tokens from both ends of a name's tokens.

    Generic means tagged ``w``, or longer than one character and not a brand
    (or, with ``generic_tags``, longer than one character with one of those tags).
    """
    flags = F.transform(tokens, lambda t: ~_generic(t, generic_tags))
    first = F.array_position(flags, True)
    last = F.size(flags) - F.array_position(F.reverse(flags), True) + 1
    return F.when(first > 0, F.slice(tokens, first, last - first + 1)) \
        .otherwise(F.array().cast("array<struct<word:string,tag:string>>"))


def is_brand_like(core: Column) -> Column:
    """One brand token and at most one token longer than one character."""
    multi = F.size(F.filter(core, lambda t: F.length(t["word"]) > 1))
    return (count_tag(core) == 1) & (multi <= 1)
