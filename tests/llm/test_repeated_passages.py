import collections

from marklink.llm.repeated_passages import repeated_passages


def test_kept_bytes_equal_a_plain_search(odd, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(t[k:k + 200] for t in raw.values() for k in range(len(t) - 199))
    for r in repeated_passages(odd).collect():
        text, removed = raw[r.doc_id], set()
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                removed.update(range(k, k + 200))
        assert r.kept == bytes(b for k, b in enumerate(text) if k not in removed)
        assert {k for s in r.spans for k in range(s.start, s.end)} == removed
        assert len(r.spans) == sum(k - 1 not in removed for k in removed)
