import random

from marklink.llm import duplicate_lines
from marklink.llm.duplicate_lines import mark_similar_lines, remove_similar_lines


def tokens(line):
    words = line.split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or {tuple(words)}


def test_marked_lines_equal_all_comparisons(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(1, f"{long}\nfirst line of two\n\nalone"), (2, f"{long} more\n  first  line\tof two\n\nother"), (3, None), (4, ""),
            (5, f"{long.replace('w3 ', 'x ')}\n{long.replace('w30', 'x').replace('w10', 'y')}"), (6, "alone\nalone"), (7, "first line of three")]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, token long")
    earlier, expected = [], {}
    for i, text in rows:
        expected[i] = []
        for k, line in enumerate((text or "").split("\n")):
            if line.split():
                own = tokens(line)
                if any(100 * len(own & o) >= 80 * len(own | o) for o in earlier):
                    expected[i].append(k)
                earlier.append(own)
    assert {r.doc_id: r.removed_lines for r in mark_similar_lines(docs).collect()} == expected
    assert expected[2] == [0, 1] and expected[6] == [0, 1]
    left = remove_similar_lines(docs)
    assert left.dtypes == docs.dtypes
    assert {r.doc_id: r.text for r in left.collect()} | {2: "\nother", 3: None, 4: "", 6: ""} == {r.doc_id: r.text for r in left.collect()}


def test_a_repeated_row_keeps_its_text(spark):
    text = "one line of six plain words\nanother line\nanother line"
    docs = spark.createDataFrame([(1, text), (1, text), (2, "another line\nand more")], "doc_id long, text string")
    left = sorted((r.doc_id, r.text) for r in remove_similar_lines(docs).collect())
    assert left == [(1, "one line of six plain words\nanother line")] * 2 + [(2, "and more")]


def test_lines_that_share_much_but_not_enough_are_not_compared_in_full(spark, monkeypatch):
    """Made-up lines of 100 words in one document: each shares a fifth of its words with the next one, but the last two are similar."""
    words = [f"word{k}" for k in range(1100)]
    lines = [" ".join(words[k:k + 100]) for k in range(0, 1000, 80)]
    lines.append(lines[-1] + " more")
    compared, whole = [], duplicate_lines.sized
    monkeypatch.setattr(duplicate_lines, "sized", lambda df: compared.append(df) or whole(df))
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert [tuple(r) for r in duplicate_lines.similar_lines(docs).collect()] == [(1, len(lines) - 1)]
    assert {r.line_no for r in compared[0].collect()} == {len(lines) - 2, len(lines) - 1}


def test_line_pairs_of_all_lengths_and_overlaps(spark):
    """Made-up lines of 1 to 70 words, cut and changed at random, against all comparisons."""
    pick = random.Random(5)
    base = [[f"{'x' * pick.randint(0, 9)}{pick.randint(0, 400)}" for _ in range(70)] for _ in range(4)]
    lines = []
    for _ in range(400):
        words = list(pick.choice(base)[pick.randint(0, 6):pick.randint(7, 70)]) or ["one"]
        for _ in range(pick.randint(0, 2)):
            words[pick.randrange(len(words))] = pick.choice(("new", "changed"))
        lines.append(" ".join(words))
    sets = [tokens(line) for line in lines]
    expected = {(k // 20, k % 20) for k, own in enumerate(sets) if any(100 * len(own & o) >= 80 * len(own | o) for o in sets[:k])}
    docs = spark.createDataFrame([(k, "\n".join(lines[20 * k:20 * k + 20])) for k in range(20)], "doc_id long, text string")
    assert {tuple(r) for r in duplicate_lines.similar_lines(docs).collect()} == expected
    assert 100 < len(expected) < 390
