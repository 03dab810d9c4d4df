import numpy as np
import pyarrow as pa

from marklink.llm.licenses import NOTICES, NoticeIndex, align, find_licenses, license_texts


def test_notices_with_small_changes(spark):
    rows = [(1, "Some text. Licensed under the Apache License, Version 2.0."), (2, None), (3, ""),
            (4, "released under THE mit license\nand also this work is licensed under the GNU general (public) License, version 3!"),
            (5, "the license of a driver"), (6, "Licensed under CC BY-NC 4.0. " * 2),
            (7, "you may not use this old file except in compliance with the License. You may get a copy of the License at")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, licenses string")
    found = {r.doc_id: [(x.license, x.start, x.end) for x in r.licenses] for r in find_licenses(docs).collect()}
    assert found == {1: [("Apache-2.0", 2, 10)], 2: [], 3: [], 4: [("MIT", 0, 5), ("GPL-3.0", 7, 19)], 5: [],
                     6: [("CC-BY-NC-4.0", 0, 7), ("CC-BY-NC-4.0", 7, 14)], 7: [("Apache-2.0", 0, 22)]}


def test_a_text_may_start_within_a_notice():
    cut = NOTICES["GPL-3.0"][1].split(" ", 5)[-1]
    found, = NoticeIndex(NOTICES).scan(pa.array([cut]), 0.8)
    assert [(x["license"], x["start"]) for x in found] == [("GPL-3.0", 0)]


def test_whole_texts_are_found_under_their_own_names():
    texts = license_texts()
    changed = {name: " ".join("other" if k % 12 == 5 else x for k, x in enumerate(t.split())) for name, t in texts.items()}
    index = NoticeIndex(NOTICES, texts)
    for kind in (texts, changed):
        found = index.scan(pa.array([f"Some code.\n{t}\nMore code." for t in kind.values()]), 0.8)
        assert [[x["license"] for x in f] for f in found] == [[name] for name in kind]
    twice, = index.scan(pa.array([texts["MIT"] + " and " + texts["MIT"] + texts["ISC"]]), 0.8)
    assert [x["license"] for x in twice] == ["MIT", "MIT", "ISC"] and all(x["coverage"] == 1 for x in twice)


def test_notices_of_the_lesser_license_have_its_name():
    found = NoticeIndex(NOTICES).scan(pa.array([NOTICES["LGPL-2.1"][0], NOTICES["AGPL-3.0"][0]]), 0.8)
    assert [[x["license"] for x in f] for f in found] == [["LGPL-2.1"], ["AGPL-3.0"]]


def test_alignment_is_the_best_of_all():
    rng = np.random.default_rng(5)
    for _ in range(60):
        notice, text = (rng.integers(1, 5, rng.integers(1, 12)).astype(np.uint64) for _ in range(2))
        score = np.zeros((len(notice) + 1, len(text) + 1, 2), int)  # score and matched words of the best up to here
        for i, a in enumerate(notice):
            for j, b in enumerate(text):
                one = (1, 1) if a == b else (-1, 0)
                score[i + 1, j + 1] = max((0, 0), tuple(score[i, j] + one), tuple(score[i, j + 1] - (1, 0)), tuple(score[i + 1, j] - (1, 0)))
        n, start, end = align(notice, text, 0, 12)
        assert n == max(map(tuple, score.reshape(-1, 2)))[1]
        assert n == 0 or notice.tolist().count(text[start]) and notice.tolist().count(text[end - 1])


def test_a_license_with_a_long_part_cut_or_put_in():
    own = license_texts()["MPL-2.0"].split()
    cut, more = own[:900] + own[1300:], own[:900] + ["other"] * 400 + own[900:]
    for words in (cut, more):
        found, = NoticeIndex({}, license_texts()).scan(pa.array([" ".join(["word"] * 50 + words)]), 0.8)
        assert [(x["license"], x["start"]) for x in found] == [("MPL-2.0", 50)]
