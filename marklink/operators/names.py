"""Personal names in company texts, learned from texts in which people marked them.

Every character gets the probabilities of being outside of names, or the first or a later
character of a name (transliterated ones apart), from the characters around it. The names are those on
the likeliest way through a text. Nothing is looked up in lists, so unseen names are found, too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklink.rules import PERSON_TAG

NAME_TAG = "nr"
#: Classes of characters: outside, first and later ones of a name, first and later ones of a transliterated name.
OUTSIDE, FIRST, LATER, FOREIGN_FIRST, FOREIGN_LATER = range(5)
#: How far the characters around a character are taken into account, and the number of feature columns.
REACH, COLUMNS = 3, 1 << 16
NAMES = "array<struct<start:int,name:string,tag:string>>"


def _characters(texts: DataFrame) -> DataFrame:
    """One row for each character of ``text_id, text, ...``: its place ``i`` from 1, and ``around``, its features."""
    around = [F.concat(F.lit(f"{k}:"), F.get("chars", F.col("i") + k - 1)) for k in range(-REACH, REACH + 1)]
    pairs = [F.concat(F.lit(f"{k}+"), F.get("chars", F.col("i") + k - 1), F.get("chars", F.col("i") + k)) for k in range(-REACH, REACH)]
    edges = [F.when(F.col("i") == 1, F.lit("start")), F.when(F.col("i") == F.size("chars"), F.lit("end"))]
    return texts.withColumn("chars", F.regexp_extract_all("text", F.lit("(?s)."), F.lit(0))) \
        .select("*", F.explode(F.sequence(F.lit(1), F.size("chars"))).alias("i")) \
        .withColumn("around", F.array_compact(F.array(*around, *pairs, *edges))).drop("chars")


def _hashing() -> HashingTF:
    return HashingTF(inputCol="around", outputCol="features", numFeatures=COLUMNS, binary=True)


def labelled_texts(labels: DataFrame) -> DataFrame:
    """One row for each text: repeated rows count once, and empty texts don't."""
    return labels.where(F.length("text") > 0).groupBy("text_id").agg(F.any_value(F.struct("text", "names")).alias("s")).select("text_id", "s.*")


def train(texts: DataFrame) -> LogisticRegressionModel:
    """Learn from ``text_id, text, names``; texts with null names, which nobody marked, are ignored."""
    def place(first: int, later: int, name) -> Column:
        return F.when(F.col("i") == name["start"], F.lit(first)).otherwise(F.lit(later))

    inside = F.filter("names", lambda n: F.col("i").between(n["start"], n["start"] + F.length(n["name"]) - 1))
    name = F.get(inside, F.lit(0))
    label = F.when(name.isNull(), F.lit(OUTSIDE)).when(name["tag"] == PERSON_TAG, place(FOREIGN_FIRST, FOREIGN_LATER, name)) \
        .otherwise(place(FIRST, LATER, name))
    rows = _characters(texts.where("names is not null")).withColumn("label", label.cast("double")).select("around", "label")
    # Unscaled columns: scaling would give characters seen once or twice as much weight as common ones.
    return LogisticRegression(family="multinomial", standardization=False, regParam=1e-6, maxIter=100).fit(_hashing().transform(rows))


def _likeliest(scores: np.ndarray) -> list[int]:
    """The likeliest classes of successive characters, where later characters of a name follow one of the same kind."""
    follows = np.full((5, 5), -np.inf)
    follows[:, [OUTSIDE, FIRST, FOREIGN_FIRST]] = 0
    follows[[FIRST, LATER], LATER] = follows[[FOREIGN_FIRST, FOREIGN_LATER], FOREIGN_LATER] = 0
    best, back = np.where(np.isin(range(5), (LATER, FOREIGN_LATER)), -np.inf, scores[0]), []
    for row in scores[1:]:
        ways = best[:, None] + follows
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + row
    way = [int(best.argmax())]
    for step in reversed(back):
        way.append(int(step[way[-1]]))
    return way[::-1]


def _decoder():
    @F.pandas_udf("array<int>")
    def decode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _likeliest(np.log(np.stack(t) + 1e-12)))
    return decode


def find_names(model: LogisticRegressionModel, texts: DataFrame) -> DataFrame:
    """``text_id, names``: the names in each text that has any, with ``start`` (from 1), ``name`` and ``tag``."""
    scored = model.transform(_hashing().transform(_characters(texts.select("text_id", "text").where(F.length("text") > 0))))
    by_text = scored.select("text_id", "i", vector_to_array("probability").alias("p")).groupBy("text_id") \
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "p"))), lambda c: c["p"]).alias("p"))
    classes = by_text.select("text_id", _decoder()("p").alias("way"))
    begins = lambda c: c.isin(FIRST, FOREIGN_FIRST)
    places = F.filter(F.transform("way", lambda c, i: F.when(begins(c), i + 1)), lambda i: i.isNotNull())

    def name(start: Column) -> Column:
        rest = F.slice("way", start + 1, F.size("way"))
        other = F.array_position(F.transform(rest, lambda c: c.isin(LATER, FOREIGN_LATER)), False)
        length = F.when(other > 0, other).otherwise(F.size(rest) + 1).cast("int")
        return F.struct(start.cast("int").alias("start"), F.substring(F.col("text"), start, length).alias("name"),
                        F.when(F.get("way", start - 1) == FIRST, F.lit(NAME_TAG)).otherwise(F.lit(PERSON_TAG)).alias("tag"))

    return texts.select("text_id", "text").join(classes, "text_id").select("text_id", F.transform(places, name).cast(NAMES).alias("names")) \
        .where(F.size("names") > 0)


def with_names(tokens: Column, names: Column) -> Column:
    """Replace the tokens that make up a name by one token with the name's tag, so that brand recognition respects it.

    A name that begins or ends within a token changes nothing. Null ``names`` are none.
    """
    start = lambda i: F.aggregate(F.slice(tokens, F.lit(1), i), F.lit(1), lambda n, t: n + F.length(t["word"]))
    placed = F.transform(tokens, lambda t, i: F.struct(start(i).alias("at"), t["word"].alias("word"), t["tag"].alias("tag")))
    end = lambda t: t["at"] + F.length(t["word"])
    whole = F.filter(F.transform(F.coalesce(names, F.array().cast(NAMES)), lambda n: F.struct(
        n["start"].alias("at"), n["name"].alias("word"), n["tag"].alias("tag"))),
        lambda n: F.exists(placed, lambda t: t["at"] == n["at"]) & F.exists(placed, lambda t: end(t) == end(n)))
    rest = F.filter(placed, lambda t: ~F.exists(whole, lambda n: (t["at"] >= n["at"]) & (end(t) <= end(n))))
    return F.transform(F.array_sort(F.concat(rest, whole)), lambda t: F.struct(t["word"].alias("word"), t["tag"].alias("tag")))
