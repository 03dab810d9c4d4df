"""Rule constants that define what the brand jobs compute.

Cue lists, clause delimiters, neighbour-exemption sets and script patterns are the
semantics of brand recognition; they are defaults that callers may override through
:class:`Rules`. Curated word lists (brands, block lists, allow lists) are data and are
read from the ``word_list`` table, never hard-coded here.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Selling cues for short fields: a company name containing one marks a trader, and
# a business-scope clause containing one can name brands the company sells.
SHORT_CUES: tuple[str, ...] = (
    "销售", "营销", "经销", "专卖店", "贸易", "代理", "商行", "维修", "商店", "经营", "售后服务", "批发",
)

# Selling cues for long free text (company introductions).
LONG_CUES: tuple[str, ...] = (
    "主营", "销售", "经销", "贸易", "代理", "维修", "经营", "售后服务", "批发", "战略合作", "合作伙伴",
)

# Characters that end a clause: ；。;！!？?,， and the ASCII space (not . 、 or newline).
CLAUSE_DELIMITERS: str = "；。;！!？?,， "

# A one-character neighbour of a brand is harmless when its word is one of these ...
ESCAPE_WORDS: tuple[str, ...] = ("等", "的", "是")

# ... and its part-of-speech tag is one of these (both are needed under the default policy).
ESCAPE_TAGS: tuple[str, ...] = (
    "w", "c", "cc", "ul", "ule", "ulian", "uv", "uz", "p", "pba", "pbei", "u", "ud",
    "ude1", "ude2", "ude3", "udeng",
)

# Tags the jobs depend on.
BRAND_TAG = "bn"          # brand word
MASK_TAG = "cn"           # company name that contains a brand but is unrelated to it
PLACE_TAG = "ns"          # place name
ORG_SUFFIX_TAG = "nis"    # organisation suffix such as 有限公司
PERSON_TAG = "nrf"        # transliterated personal name
PUNCT_TAG = "w"           # punctuation or space
NAMED_ENTITY_TAGS: tuple[str, ...] = ("nz", "ntc")  # proper noun, company name

# A franchise store suffix does not count as a branch when truncating names.
BRANCH_EXEMPT_SUFFIXES: tuple[str, ...] = ("专卖店",)

# Han characters as the brand curation treats them: U+4E00..U+9FA5.
HAN_CLASS = "一-龥"
# A run of Han characters (and the middle dot) and a run of anything else.
HAN_RUN = "[" + HAN_CLASS + "·]+"
OTHER_RUN = "[^" + HAN_CLASS + "]+"

# Tokeniser atoms: a run of Latin-script letters and ASCII digits, or any single character.
ATOM_PATTERN = r"[\p{IsLatin}0-9]+|(?s:.)"

# Frequency given to every entry of a curated word list.
CUSTOM_FREQ = 1000

# Word lists and the tag each gives its entries (None: a rule list, not a lexicon layer).
LIST_TAGS: dict[str, str | None] = {
    "brand_base": "bn",
    "brand_spaced": "bn",
    "brand_ambiguous": "bn",
    "brand_high_ambiguity": "bn",
    "name_context": "bn",
    "company_masking": "cn",
    "place": "ns",
    "block_han": None,
    "block_internet": None,
    "block_other": None,
    "keep_whole": None,
    "short_han": None,
    "short_other": None,
}


def alternation(words) -> str:
    """A regex alternation matching any of ``words`` literally, longest first."""
    ordered = sorted(set(words), key=lambda w: (-len(w), w))
    return "(?:" + "|".join(re.escape(w) for w in ordered) + ")"


@dataclass(frozen=True)
class Rules:
    """Rule parameters of the seller and mention jobs; defaults follow the constants above."""

    short_cues: tuple[str, ...] = SHORT_CUES
    long_cues: tuple[str, ...] = LONG_CUES
    delimiters: str = CLAUSE_DELIMITERS
    escape_words: tuple[str, ...] = ESCAPE_WORDS
    escape_tags: tuple[str, ...] = ESCAPE_TAGS
    branch_exempt: tuple[str, ...] = field(default=BRANCH_EXEMPT_SUFFIXES)
    policy: str = "tag_and_word"

    def delimiter_class(self) -> str:
        return "[" + "".join(re.escape(c) for c in self.delimiters) + "]"


DEFAULT_RULES = Rules()
