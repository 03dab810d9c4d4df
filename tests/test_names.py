"""Names found in held-out texts, and the brands that they veto."""

import pytest
from pyspark.sql import functions as F

from marklink import jobs
from marklink.functions import tokens as tk
from marklink.operators.names import with_names
from tests.conftest import tables_dir
from tests.test_loans import _rows


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_names_in_texts_that_were_not_learned_from(spark, sf):
    d = tables_dir(sf)
    texts = {i: (t, names) for i, t, names in _rows(d, "SELECT text_id, text, names FROM person_label")}
    got = [tuple(r) for r in jobs.recognise_person_names(spark, d).collect()]
    assert all(i % 5 == 0 and texts[i][0][start - 1:start - 1 + len(name)] == name for i, start, name, _ in got)
    marks = lambda test: {(i, n["start"], n["name"], n["tag"]) for i, (_, names) in texts.items() if (i % 5 == 0) == test for n in names or ()}
    true, learned = marks(True), {n for _, _, n, _ in marks(False)}
    judged = {r for r in got if texts[r[0]][1] is not None}
    new = {r for r in true if r[2] not in learned}
    shares = [len(judged & true) / len(judged), len(judged & true) / len(true), len(judged & new) / len(new)]
    assert min(shares) >= 0.9, shares


def test_a_transliterated_name_vetoes_the_brand_beside_it(spark):
    """Made-up tokens: the name is cut into single characters, as no lexicon knows it."""
    kind = "tokens array<struct<word:string,tag:string>>, names array<struct<start:int,name:string,tag:string>>"
    cut = [("聘请", "v"), ("托卡", "x"), ("肯", "x"), ("星岚", "bn"), ("经销", "v")]
    rows = [(1, cut, [(3, "托卡肯", "nrf")]), (2, cut, [(3, "托卡肯", "nr")]), (3, cut, [(4, "卡肯", "nrf")]), (4, cut, None), (5, [], None)]
    df = spark.createDataFrame(rows, "id int, " + kind).withColumn("new", with_names(F.col("tokens"), F.col("names")))
    got = {r.id: ([t.word for t in r.new], r.brands) for r in df.withColumn("brands", tk.recognise(F.col("new"))).collect()}
    whole = ["聘请", "托卡肯", "星岚", "经销"]
    assert got == {1: (whole, []), 2: (whole, ["星岚"]), 3: ([w for w, _ in cut], []), 4: ([w for w, _ in cut], []), 5: ([], [])}
