"""Remove lines that nearly repeat an earlier line of the corpus, by an exact set-similarity join.

A line's tokens are its five-word shingles. They are ordered by the length of their last word, as long words
tend to be rare, and two similar lines must share one of their first few tokens. Lines meet on those tokens only.

What two lines share among their first tokens bounds what they can share in all. Lines that stay below
that with every other line are done; for the rest, full token sets decide. A line needs just one similar
earlier line, so semi-joins look for it and no list of pairs arises. Only built-in functions are used.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

# Arrays that are never empty are exploded with explode_outer: explode() adds a
# filter on the array's size, which would compute the array a second time.
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marklink.functions.columns import let
from marklink.llm.joins import sized
from marklink.session import checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 80
#: The lower bits of a token are a hash, the upper ones its place in the order of tokens.
HASH_BITS = 55

LINE_HAS_WORD = r"[^\x20\x09-\x0D]"


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` of all lines that hold a word."""
    return documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")) \
        .where("doc_id is not null").where(F.col("line").rlike(LINE_HAS_WORD))


def _words(line: str):
    """The words of a line; splitting at single blanks is the fast way where nothing else separates them."""
    other = F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    text = F.col(line)
    plain = reduce(and_, [~text.contains(x) for x in ("  ", "\t", "\v", "\f", "\r")], ~text.startswith(" ") & ~text.endswith(" "))
    return F.when(plain, F.split(line, " ")).otherwise(other)


def _tokens(lines: DataFrame) -> DataFrame:
    """Replace ``line`` by ``tokens``: distinct shingle hashes in ascending order, those with a long last word first.

    A line of fewer than five words is one shingle.
    """
    low = F.lit((1 << HASH_BITS) - 1)

    def tokens(words):
        def token(last, i):
            short = F.lit(255) - F.least(F.octet_length(last), F.lit(255))
            own = F.xxhash64(last, *[F.get(words, i + k) for k in range(SHINGLE_WORDS - 1)])
            return F.shiftleft(short.cast("long"), HASH_BITS).bitwiseOR(own.bitwiseAND(low))

        each = F.transform(F.slice(words, SHINGLE_WORDS, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))), token)
        return F.when(F.size(words) < SHINGLE_WORDS, F.array(F.xxhash64(words).bitwiseAND(low))).otherwise(each)

    return lines.withColumn("tokens", F.sort_array(F.array_distinct(let(_words("line"), tokens)))).drop("line")


def _meetings(documents: DataFrame, percent: int) -> DataFrame:
    """``doc_id, line_no, again, check, token, i, n`` for each of a line's first tokens that another line has there, too.

    ``i`` is the token's place from 1 and ``n`` the number of tokens. ``again`` is true for lines whose tokens
    equal those of an earlier line; they have one row. A repeated document's lines share their places and are
    earlier than none of each other; ``check`` tells them apart.
    """
    n = F.size("tokens")
    leading = F.slice("tokens", F.lit(1), (n - F.ceil(n * percent / 100) + 1).cast("int"))
    equal = Window.partitionBy("key", "check").orderBy("doc_id", "line_no")
    lines = _tokens(_lines(documents)).select(
        "doc_id", "line_no", n.alias("n"), leading.alias("leading"), F.xxhash64("tokens").alias("key"),
        F.hash("tokens").alias("check")).withColumn("again", F.rank().over(equal) > 1)
    own = F.array(F.xxhash64("doc_id", "line_no"))
    each = lines.select("doc_id", "line_no", "again", "check", "n", F.posexplode_outer(
        F.when(F.col("again"), own).otherwise(F.col("leading"))).alias("i", "token"))
    return each.withColumn("lines", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("again or lines > 1") \
        .select("doc_id", "line_no", "again", "check", "token", (F.col("i") + 1).alias("i"), "n")


def similar_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, line_no`` of each line that has a similar line before it, in the order of ``doc_id, line_no``.

    ``documents`` holds ``doc_id, text``. Similar means a Jaccard similarity of the token sets of at least
    ``percent`` hundredths; the earlier line may itself be similar to one before it.
    """
    checkpoint_dir(documents.sparkSession)
    rows = _meetings(documents, percent).checkpoint()
    enough = f"* (100 + {percent}) >= {percent} * (a.n + b.n)"
    possible = f"""a.token = b.token and 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)
        and (least(a.i, b.i) + least(a.n - a.i, b.n - b.i)) {enough}"""

    # The first tokens of one of the two lines end before the other's; all that it shares besides comes after them.
    # Two lines share several first tokens, but only need to meet on the first of these.
    left = F.size("first") - F.array_position("first", F.col("token")) + 1
    narrow = rows.where("not again").groupBy("doc_id", "line_no", "check").agg(
        F.sort_array(F.collect_set("token")).alias("first"), F.collect_set(F.struct("token", "i", "n")).alias("met")) \
        .select("doc_id", "line_no", "first", F.inline("met")) \
        .select("*", left.alias("left"), (F.ceil(F.col("n") * percent / 100) - 1).alias("rest"))
    met = narrow.alias("a").join(narrow.alias("b"), F.expr(f"""{possible} and (a.doc_id <> b.doc_id or a.line_no <> b.line_no)
        and (least(a.left, b.left) + greatest(a.rest, b.rest)) {enough}
        and exists(array(array_intersect(a.first, b.first)), both -> both[0] = a.token
                   and (size(both) + greatest(a.rest, b.rest)) {enough})"""), "left_semi")
    wanted = sized(met.groupBy("doc_id", "line_no").agg(F.collect_list(F.struct("token", "i", "n")).alias("met")))
    full = _tokens(_lines(documents).join(wanted, ["doc_id", "line_no"])) \
        .select("doc_id", "line_no", "tokens", F.explode_outer("met").alias("m")).select("doc_id", "line_no", "tokens", "m.*")
    later = full.alias("a").join(full.alias("b"), F.expr(f"""{possible}
        and (b.doc_id < a.doc_id or b.doc_id = a.doc_id and b.line_no < a.line_no)
        and size(array_intersect(a.tokens, b.tokens)) {enough}"""), "left_semi")
    return later.select("doc_id", "line_no").unionAll(rows.where("again").select("doc_id", "line_no")).distinct()


def mark_similar_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """All columns of ``documents`` and ``removed_lines``: the sorted numbers of lines with a similar line before them.

    Lines are separated by newlines and counted from 0. Lines without words are never marked, nor are those of a
    row with a null ``doc_id`` or ``text``; rows that repeat a ``doc_id`` count as one document.
    """
    marked = sized(similar_lines(documents.select("doc_id", "text"), percent)
                   .groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines")))
    return documents.alias("d").join(marked.alias("m"), F.expr("d.doc_id = m.doc_id"), "left") \
        .select("d.*", F.coalesce("m.removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def remove_similar_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` with all its columns, and without the lines that :func:`mark_similar_lines` marks.

    A document that loses all lines keeps its row, with an empty text.
    """
    marked = mark_similar_lines(documents.select(F.struct("*").alias("row"), "doc_id", "text"), percent)
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("removed_lines", k)), "\n")
    text = F.when(F.size("removed_lines") > 0, kept).otherwise(F.col("text"))
    return marked.withColumn("text", text).select(
        *[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])
