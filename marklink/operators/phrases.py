"""Find strings that behave like brands in short product titles, without a list that holds them.

The characters of a word hold together: they follow each other much more often than chance would have it.
And a word stands in varied company: many characters occur before and after it. Strings with both
properties are words. Those that lists know are left out; of the others, goods close an item of a title
while brands lead over to the goods, so the place tells them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.rules import HAN_CLASS
from marklink.session import checkpoint_dir

LONGEST = 8
#: Least occurrences, cohesion (how many times more often than by chance) and variety of neighbours (in nats).
SUPPORT, COHESION, VARIETY = 3, 20.0, 0.9

#: Runs of one script, with a mark where a letter or a closing bracket follows, so that the item goes on.
_GOES_ON = f"(?<=[{HAN_CLASS}])(?=[A-Za-z)）])|(?<=[A-Za-z])(?=[{HAN_CLASS})）])"
_RUN = f"[{HAN_CLASS}]+\\x01?|[A-Za-z]+(?: [A-Za-z]+)*\\x01?"


def _neighbours(texts: DataFrame, longest: int) -> DataFrame:
    """``string, side, neighbour, n``: how often each string has each neighbour, on the left (0) and right (1).

    Neighbours are characters of the same run. At its ends they are null, or ``")"`` where the item goes on.
    Runs of Latin letters are never taken apart.
    """
    marked = F.regexp_replace("text", _GOES_ON, "\x01")
    runs = texts.select(F.explode(F.regexp_extract_all(marked, F.lit(_RUN), F.lit(0))).alias("marked")) \
        .select(F.rtrim("marked", F.lit("\x01")).alias("run"), F.when(F.endswith("marked", F.lit("\x01")), ")").alias("end"))
    size = F.length("run")
    latin = F.col("run").rlike("^[A-Za-z]")

    def strings(i):
        lengths = F.sequence(F.lit(1), F.least(F.lit(longest), size - i + 1))
        return F.transform(lengths, lambda n: F.struct(
            F.substring("run", i, n).alias("string"),
            F.when(i > 1, F.substring("run", i - 1, F.lit(1))).alias("left"),
            F.when(i + n <= size, F.substring("run", i + n, F.lit(1))).otherwise(F.col("end")).alias("right")))

    whole = F.array(F.struct(F.col("run").alias("string"), F.lit(None).cast("string").alias("left"), F.col("end").alias("right")))
    each = runs.select(F.inline(F.when(latin, whole).otherwise(F.flatten(F.transform(F.sequence(F.lit(1), size), strings)))))
    return each.select("string", F.posexplode(F.array("left", "right")).alias("side", "neighbour")) \
        .groupBy("string", "side", "neighbour").agg(F.count(F.lit(1)).alias("n"))


def score_strings(texts: DataFrame, longest: int = LONGEST, support: int = SUPPORT) -> DataFrame:
    """How much each string of ``text`` behaves like a word, for strings that occur ``support`` times or more.

    Returns ``string, n, cohesion, variety, closes``. ``cohesion`` is how many times more often the string
    occurs than its parts would meet by chance, for the weakest way to cut it in two (null for single characters
    and Latin words). ``variety`` is the lesser entropy of its neighbours on both sides; each end of a run counts
    as a neighbour of its own. ``closes`` is the share of occurrences that close an item. Null texts count nothing.
    """
    n = F.col("n")
    seen = F.col("neighbour").isNotNull() & (F.col("neighbour") != ")")
    sides = _neighbours(texts, longest).groupBy("string", "side").agg(
        F.sum("n").alias("n"), F.sum(F.when(seen, n * F.log(n)).otherwise(0.0)).alias("known"),
        F.sum(F.when(F.col("neighbour").isNull(), n).otherwise(0)).alias("open"))
    counts = sides.groupBy("string").agg(
        F.max("n").alias("n"), F.min(F.log("n") - F.col("known") / n).alias("variety"),
        F.max(F.when(F.col("side") == 1, F.col("open") / n)).alias("closes")).where(n >= support)
    characters = sides.where((F.col("side") == 0) & (F.length("string") == 1)).agg(F.sum("n").alias("characters"))

    # A part occurs at least as often as the whole, so no part is missing from the counts.
    cuts = counts.where((F.length("string") > 1) & ~F.col("string").rlike("^[A-Za-z]")) \
        .select("string", n, F.explode(F.expr("sequence(1, length(string) - 1)")).alias("k")) \
        .select("string", n, F.expr("left(string, k)").alias("a"), F.expr("substring(string, k + 1)").alias("b"))
    a, b = (counts.select(F.col("string").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    cohesion = cuts.join(a, "a").join(b, "b").groupBy("string").agg(F.min(n / F.col("n_a") / F.col("n_b")).alias("bound"))
    return counts.join(cohesion, "string", "left") \
        .select("string", "n", (F.col("bound") * characters.scalar()).alias("cohesion"), "variety", "closes")


def unlisted_brands(texts: DataFrame, known: DataFrame, longest: int = LONGEST, support: int = SUPPORT,
                    cohesion: float = COHESION, variety: float = VARIETY) -> DataFrame:
    """Words of product titles that are used like brands and that no list knows.

    ``texts`` holds ``text`` and ``known`` the ``word`` entries of all lists. Returns ``candidate, occurrences,
    cohesion, variety`` (see :func:`score_strings`). A string that starts or ends with a known word or with a word
    for goods, of two characters or more, is a phrase and not a brand.
    """
    checkpoint_dir(texts.sparkSession)
    words = score_strings(texts, longest, support) \
        .where((F.length("string") > 1) & (F.col("variety") >= variety)) \
        .where(F.col("cohesion").isNull() | (F.col("cohesion") >= cohesion)).checkpoint()
    goods = words.where("closes > 0.5").select(F.col("string").alias("word"))
    listed = known.select("word").unionByName(goods).where(F.length("word") > 1).distinct()
    brands = words.where("closes <= 0.5")
    edges = F.expr("""if(string rlike '^[A-Za-z]', array(string), array_distinct(flatten(transform(
        sequence(2, length(string)), k -> array(left(string, k), right(string, k))))))""")
    phrases = brands.select("string", F.explode(edges).alias("word")).join(listed, "word", "left_semi").select("string")
    return brands.join(phrases, "string", "left_anti").select(
        F.col("string").alias("candidate"), F.col("n").alias("occurrences"), "cohesion", "variety")
