import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marklink.llm.personal_data import BASE_KINDS, find_spans, luhn

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


# The card number is a well-known test number; everything else is put together at random.
@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.", "@", "1", "22", "255", "300", ".", "-", "+", " ", "(", ")", "4111111111111111", "é", "İ",
                                 "x", "://", "iban", "token="]), max_size=40))
def test_fixed_kinds_equal_their_patterns(parts):
    text = "".join(parts)
    assert [s for s in find_spans(text) if s[0] in BASE_KINDS] == plain(text)


def test_values_at_other_anchors():
    # Made up for this test; the IBAN is a published example.
    text = "see https://example.com/a?b=1, IBAN DE89 3704 0044 0532 0130 00. password=hunter2x9 and token = \"ab12cd34\""
    assert [(k, text[a:b]) for k, a, b in find_spans(text) if k not in BASE_KINDS] == [
        ("url", "https://example.com/a?b=1"), ("iban", "DE89 3704 0044 0532 0130 00"),
        ("account", "hunter2x9"), ("account", "ab12cd34")]
