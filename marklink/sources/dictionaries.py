"""Parsing raw dictionary lines and curated word lists into tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marklink.rules import CUSTOM_FREQ, LIST_TAGS


def _prepared_line(line: Column) -> Column:
    # Drop one final carriage return, turn tabs into spaces, then drop trailing blanks.
    no_cr = F.regexp_replace(line, "\r$", "")
    spaced = F.translate(no_cr, "\t", " ")
    return F.regexp_replace(spaced, " +$", "")


def parse_tag_freqs(nature: Column) -> Column:
    """``"nz 5 n 1"`` as ``[(nz, 5), (n, 1)]``; ``[]`` for NULL."""
    parts = F.split(nature, " ", -1)
    # A non-NULL nature has at least one part, so the sequence never runs backwards.
    pairs = F.transform(
        F.sequence(F.lit(0), (F.ceil(F.size(parts) / 2) - 1).cast("int")),
        lambda i: F.struct(
            F.get(parts, i * 2).alias("tag"),
            F.get(parts, i * 2 + 1).try_cast("bigint").alias("freq"),
        ),
    )
    return F.when(nature.isNull(), F.array().cast("array<struct<tag:string,freq:bigint>>")) \
        .otherwise(pairs)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files with their numbers from 1 in each: ``file, line_no, line``.

    Large files are read in blocks by many tasks. The lines of each block are counted, so that every line's place in its
    block gives its number. Final carriage returns stay.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(blocks, ["file", "block"]).select("file", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def load_core_dictionary(raw: DataFrame) -> DataFrame:
    """Core dictionary lines ``word tag freq [tag freq ...]`` as typed rows.

    Input columns ``line_no, line``. Output ``line_no, word, nature, tags``: one row
    per non-blank line, where ``nature`` is the raw text after the first space
    (NULL for a bare word) and ``tags`` its typed ``(tag, freq)`` pairs.
    """
    prepared = raw.select("line_no", _prepared_line(F.col("line")).alias("line")) \
        .where(F.length("line") > 0)
    has_space = F.instr(F.col("line"), " ") > 0
    word = F.when(has_space, F.substring_index(F.col("line"), " ", 1)).otherwise(F.col("line"))
    nature = F.when(has_space, F.expr("substring(line, instr(line, ' ') + 1)"))
    return (prepared
            .select("line_no", word.alias("word"), nature.alias("nature"))
            .withColumn("tags", parse_tag_freqs(F.col("nature"))))


def load_word_lists(raw: DataFrame) -> DataFrame:
    """Curated word-list lines as ``list_name, word, tag, freq``, one row per entry.

    An entry is a line without its final carriage return and outer ASCII blanks;
    inner spaces stay, blank entries are skipped and repeats collapse.
    """
    tag_map = F.create_map(*[x for k, v in LIST_TAGS.items() for x in (F.lit(k), F.lit(v))])
    word = F.regexp_replace(F.regexp_replace(F.col("line"), "\r$", ""), "^[ \t]+|[ \t]+$", "")
    return (raw.select("list_name", word.alias("word"))
            .where(F.length("word") > 0)
            .distinct()
            .select("list_name", "word",
                    F.element_at(tag_map, F.col("list_name")).alias("tag"),
                    F.lit(CUSTOM_FREQ).cast("bigint").alias("freq")))


def load_word_pairs(raw: DataFrame) -> DataFrame:
    """Lines ``first@second count`` as ``first, second, n``: how often one word follows another.

    Input columns ``line_no, line``. A pair listed again counts as its last line says. Blank lines and lines of
    another form are skipped; a word may be ``@`` itself.
    """
    part = lambda k: F.regexp_extract("line", r"^(.[^@]*)@(.[^@]*) +([0-9]+)$", k)
    pairs = raw.select("line_no", _prepared_line(F.col("line")).alias("line")) \
        .select("line_no", part(1).alias("first"), part(2).alias("second"), part(3).try_cast("bigint").alias("n"))
    return pairs.where("n is not null").groupBy("first", "second").agg(F.max_by("n", "line_no").alias("n"))


def load_word_list(lines: DataFrame, tag: str | None, freq: int = CUSTOM_FREQ,
                   line_col: str = "value") -> DataFrame:
    """One word list read with ``spark.read.text``: ``word, tag, freq`` per entry."""
    word = F.regexp_replace(F.regexp_replace(F.col(line_col), "\r$", ""), "^[ \t]+|[ \t]+$", "")
    return (lines.select(word.alias("word")).where(F.length("word") > 0).distinct()
            .select("word", F.lit(tag).cast("string").alias("tag"),
                    F.lit(freq).cast("bigint").alias("freq")))



# DuckDB reference SQL for parsing the raw dictionary tables.
LOAD_CORE_DICTIONARY_SQL = r"""
WITH p AS (
  SELECT line_no, regexp_replace(replace(regexp_replace(line, '\r$', ''), chr(9), ' '), ' +$', '') AS line
  FROM core_dictionary),
q AS (SELECT line_no, line, strpos(line, ' ') AS sp FROM p WHERE length(line) > 0),
r AS (SELECT line_no,
             CASE WHEN sp > 0 THEN substr(line, 1, sp - 1) ELSE line END AS word,
             CASE WHEN sp > 0 THEN substr(line, sp + 1) END AS nature
      FROM q)
SELECT line_no, word, nature,
       CASE WHEN nature IS NULL THEN []
            ELSE list_transform(range(0, CAST(ceil(len(string_split(nature, ' ')) / 2) AS BIGINT)),
                   lambda k: {'tag': string_split(nature, ' ')[2 * k + 1],
                              'freq': TRY_CAST(string_split(nature, ' ')[2 * k + 2] AS BIGINT)})
       END AS tags
FROM r
"""

LOAD_WORD_LISTS_SQL = r"""
WITH e AS (
  SELECT DISTINCT list_name,
         regexp_replace(regexp_replace(line, '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g') AS word
  FROM word_list)
SELECT list_name, word,
       CASE WHEN list_name IN ('brand_base', 'brand_spaced', 'brand_ambiguous', 'brand_high_ambiguity',
                               'name_context') THEN 'bn'
            WHEN list_name = 'company_masking' THEN 'cn'
            WHEN list_name = 'place' THEN 'ns' END AS tag,
       CAST(1000 AS BIGINT) AS freq
FROM e WHERE length(word) > 0
"""

# Both parsed tables as common table expressions, for statements over them.
ENTRIES_CTE = f"""
WITH core_entries AS ({LOAD_CORE_DICTIONARY_SQL}),
word_entries AS ({LOAD_WORD_LISTS_SQL})
"""
