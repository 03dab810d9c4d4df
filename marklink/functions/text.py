"""Column expressions that clean and classify profile text.

Each function maps a string column to a string or boolean column with Spark's
JVM regex functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marklink.rules import HAN_CLASS, SHORT_CUES, alternation

# Each shortest (…), （…） or 【…】 span on one line.
_SHORTEST_BRACKETS = r"\([^\n)]*\)|（[^\n）]*）|【[^\n】]*】"


def strip_brackets(c: Column) -> Column:
    """Delete every shortest ``(…)``, ``（…）`` or ``【…】`` span, left to right.

    Spans do not nest (``a(b(c)d)`` gives ``ad)``) and an unclosed opener stays.
    """
    return F.regexp_replace(c, _SHORTEST_BRACKETS, "")


def blank_brackets(c: Column) -> Column:
    """Replace, on each line, the first ``(`` to the last ``)`` by one space; then ``（）``."""
    ascii_done = F.regexp_replace(c, r"\([^\n]*\)", " ")
    return F.regexp_replace(ascii_done, r"（[^\n]*）", " ")


def _cue_bracket_pattern(cues: Iterable[str]) -> str:
    cue = alternation(cues)
    kinds = [("(", ")"), ("（", "）"), ("【", "】")]
    parts = []
    for open_, close in kinds:
        o, c = re.escape(open_), re.escape(close)
        inner = f"[^{o}{c}]*"
        parts.append(f"{o}{inner}{cue}{inner}{c}")
    return "|".join(parts)


def strip_cue_brackets(c: Column, cues: Iterable[str] = SHORT_CUES) -> Column:
    """Delete innermost bracket spans (three kinds) that hold a cue, left to right."""
    return F.regexp_replace(c, _cue_bracket_pattern(cues), "")


def clean_long_text(c: Column, cues: Iterable[str] = SHORT_CUES) -> Column:
    """Delete cue-bearing bracket spans and ``<…>`` spans holding no Han character.

    Both kinds are removed in one left-to-right pass without overlap, so
    ``a<b and c>d`` gives ``ad`` and a tag holding a Han character stays.
    """
    markup = f"<[^>{HAN_CLASS}]*>"
    return F.regexp_replace(c, _cue_bracket_pattern(cues) + "|" + markup, "")


def contains_any(c: Column, words: Iterable[str]) -> Column:
    """Whether ``c`` contains any of ``words`` as a substring; NULL text gives false."""
    return F.coalesce(c.rlike(alternation(words)), F.lit(False))


def split_clauses(c: Column, delimiter_class: str) -> Column:
    """Split text at every delimiter character, keeping empty pieces."""
    return F.split(c, delimiter_class, -1)


# DuckDB reference SQL for the cleaning steps, over the current profiles.
_LATEST_CTE = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
                 FROM company_profile WHERE id IS NOT NULL) WHERE rn = 1)
"""

STRIP_BRACKETS_SQL = _LATEST_CTE + r"""
SELECT id, regexp_replace(company_name, '\([^\n)]*\)|（[^\n）]*）|【[^\n】]*】', '', 'g') AS company_name
FROM latest
"""

BLANK_BRACKETS_SQL = _LATEST_CTE + r"""
SELECT id, regexp_replace(regexp_replace(company_name, '\([^\n]*\)', ' ', 'g'), '（[^\n]*）', ' ', 'g')
       AS company_name
FROM latest WHERE company_name IS NOT NULL
"""


def _cue_bracket_sql(cues=SHORT_CUES) -> str:
    return _cue_bracket_pattern(cues).replace("'", "''")


STRIP_CUE_BRACKETS_SQL = _LATEST_CTE + f"""
SELECT id, regexp_replace(description, '{_cue_bracket_sql()}', '', 'g') AS description FROM latest
"""

CLEAN_LONG_TEXT_SQL = _LATEST_CTE + f"""
SELECT id, regexp_replace(company_intro, '{_cue_bracket_sql()}|<[^>{HAN_CLASS}]*>', '', 'g') AS company_intro
FROM latest
"""

CUE_CLAUSES_SQL = _LATEST_CTE + f"""
, d AS (SELECT id, regexp_replace(description, '{_cue_bracket_sql()}', '', 'g') AS d
        FROM latest WHERE description IS NOT NULL),
pieces AS (SELECT id, unnest(list_transform(string_split_regex(d, '[；。;！!？?,， ]'),
                                            lambda x, i: {{'pos': i, 'clause': x}}), recursive := true)
           FROM d)
SELECT id, CAST(pos AS INTEGER) AS pos, clause FROM pieces
WHERE regexp_matches(clause, '{alternation(SHORT_CUES)}')
"""
