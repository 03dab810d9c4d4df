import re

from marklink.llm.decontaminate import benchmark_overlap
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_hits_equal_a_plain_search(spark, odd, texts):
    items = [(1, prose(4, 5000)[2000:2400].upper()), (2, "東京 😀"), (3, None), (4, "..."), (5, prose(2, 60).replace(" ", ", ")), (5, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for i, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            size = min(13, len(wanted))
            windows = {tuple(wanted[k:k + size]) for k in range(len(wanted) - size + 1)} if wanted else set()
            for k in range(len(own) - size + 1):
                if size and tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        expected[i] = len(own), len(hit), sorted(found)
    for limit in (250_000, 100):  # all items at once, and in several parts
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(odd, benchmark, max_windows=limit).collect()}
        assert got == expected
    assert expected[12][1] and expected[8][2] == ["5"]
