"""Find personal data in texts by expanding around anchors.

One Aho-Corasick pass finds at-signs, address schemes and identifier cues;
small deterministic parsers then find the bounds of the e-mail address, web
address or account value at each anchor and validate it. Numbers (network
addresses, payment cards, telephones) start at their own first digit or plus sign.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds with a fixed definition, in the order used for equal starts; then those found at other anchors.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "iban", "account")

#: Words that announce an account identifier or its secret.
ACCOUNT_CUES = ("account", "acct", "user id", "userid", "username", "login", "passport", "ssn",
                "password", "passwd", "token", "api_key", "apikey", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[^\s<>\"'`|\\^{}]+")
_IBAN = re.compile(r"[ :#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_VALUE = re.compile(r"(?: (?:number|no\.?|id|is))?[ ]?[:=#]?[ ]?[\"']?([A-Za-z0-9_/+.-]*[0-9][A-Za-z0-9_/+.=-]*)")


@cache
def _anchors():
    import ahocorasick
    found = ahocorasick.Automaton()
    for word, kind in (("@", "email"), ("://", "url"), ("iban", "iban"), *((c, "account") for c in ACCOUNT_CUES)):
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def _iban_valid(value: str) -> bool:
    value = value.replace(" ", "")
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _numbers(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data in a text, by start, then by kind; in code points, end exclusive.

    Spans of one kind don't overlap; spans of different kinds may.
    """
    if not text:
        return []
    spans = _numbers(text) if _DIGIT.search(text) else []
    done = dict.fromkeys(KINDS, 0)  # where the last span of each kind ended
    lowered = text.lower()
    for last, (kind, size) in _anchors().iter(lowered if len(lowered) == len(text) else text):
        start, end = last - size + 1, last + 1
        if start < done[kind]:
            continue
        if kind == "email":
            domain = _DOMAIN.match(text, end)
            while start > done[kind] and text[start - 1] in _LOCAL:
                start -= 1
            found = (start, domain.end()) if domain and start < last else None
        elif kind == "url":
            while start > done[kind] and text[start - 1] in _SCHEME:
                start -= 1
            while start < last and not text[start].isalpha():
                start += 1
            rest = _ADDRESS.match(text, end)
            stop = end + len(rest[0].rstrip(".,;:!?)]")) if rest else end
            found = (start, stop) if text[start].isalpha() and stop > end else None
        else:
            value = (_IBAN if kind == "iban" else _VALUE).match(text, end)
            valid = value and (_iban_valid(value[1]) if kind == "iban" else len(value[1].strip(".=-")) >= 6)
            found = (value.start(1), value.start(1) + len(value[1].rstrip(".-"))) if valid else None
        if found:
            spans.append((kind, *found))
            done[kind] = found[1]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every document row; ``spans`` lists ``kind, start, end`` as :func:`find_spans`.

    ``documents`` holds ``doc_id, text``; other columns are ignored. A null or empty text has no spans.
    """
    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(text: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py())] for t in text], kind)

    return documents.select("doc_id", spans.asNondeterministic()("text").alias("spans"))
