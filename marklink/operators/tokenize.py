"""Leftmost-longest lexicon tokenisation as a Spark join plan.

Text is cut into atoms: runs of Latin-script letters and ASCII digits, and every
other character alone. From the first atom on, the lexicon word covering the most
atoms wins; without one, a single atom is a token; scanning continues after the
token. Unmatched atoms are tagged ``m`` (digits), ``nx`` (other Latin runs),
``x`` (other letters, Han included) or ``w`` (everything else).

The plan is relational and stays in the JVM:

1. one row per atom position, carrying a window of the next few atoms (4, or the
   longest lexicon word's length where the atom starts a longer word);
2. a broadcast join to the lexicon's ``(first atom -> word lengths)`` heads keeps
   only candidate lengths some word could have at that position;
3. a broadcast join of the candidate strings to the lexicon finds matches;
4. a running maximum of match ends over a window splits each text into clusters
   of overlapping matches; scanning never crosses a cluster start, so the greedy
   choice (longest match at each reached position) is folded within each (small)
   cluster;
5. clusters are reassembled in order into one token array per text.

Every step groups by the text key, so when the input is hash-partitioned by its
first key (as ``latest_profiles`` output is), the whole plan adds no shuffle.

Lexicons above ``broadcast_limit`` rows are joined by shuffle instead. A bit filter of bounded
size, over the first two atoms and the length of every word, leaves few strings to look up there.

Lexicons of up to ``TABLE_LIMIT`` words need no such rows for tokens: they become a hash table by first
two atoms, and each text is scanned where it lies, so a task holds one text at a time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marklink.functions.columns import let
from marklink.rules import ATOM_PATTERN

BROADCAST_LIMIT = 2_000_000
# Lexicons of up to so many words are looked up in a hash table that every task gets.
TABLE_LIMIT = 200_000
# Positions carry a window of SHORT_WINDOW atoms unless their atom starts a longer
# word; up to LONG_HEAD_LIMIT such first atoms are kept as an in-plan hash set.
SHORT_WINDOW = 4
LONG_HEAD_LIMIT = 10_000
# A large lexicon's filter has about 16 bits for each word, and at most 2**26 (8 MB). Occurrences of a
# one-atom word are looked up under one of ATOM_SALTS keys, so that no task gets all those of a frequent one.
MAX_FILTER_BITS = 1 << 26
ATOM_SALTS = 32
# Every character becomes several rows that are sorted within its task, so tasks are cut by their text, not by their bytes.
TASK_CHARS = 250_000
TOKEN_ARRAY = "array<struct<p:int,word:string,tag:string>>"


def atoms(c: Column) -> Column:
    return F.regexp_extract_all(c, F.lit(ATOM_PATTERN), 0)


def text_tasks(texts: DataFrame, columns: tuple[str, ...]) -> int:
    """How many tasks to deal ``texts`` to, so that each tokenises about ``TASK_CHARS`` characters of ``columns``."""
    chars = texts.agg(F.sum(sum(F.coalesce(F.length(c), F.lit(0)) for c in columns))).first()[0] or 0
    return max(-(-chars // TASK_CHARS), 2)


def default_tag(atom: Column) -> Column:
    """Tag of an atom no lexicon word covers."""
    return (F.when(atom.rlike(r"\A\p{Nd}+\z"), F.lit("m"))
            .when(atom.rlike(r"\A[\p{IsLatin}0-9]+\z"), F.lit("nx"))
            .when(atom.rlike(r"\A\p{L}\z"), F.lit("x"))
            .otherwise(F.lit("w")))


class PreparedLexicon:
    """A lexicon made ready for matching: words, heads and size bounds.

    The prepared entries are persisted (memory, then disk) so the size check and
    every tokenising job that uses them read the lexicon once; call
    :meth:`release` when done with it.
    """

    def __init__(self, lexicon: DataFrame, view_col: str | None = None,
                 broadcast_limit: int = BROADCAST_LIMIT):
        self.view_col = view_col
        vcols = [view_col] if view_col else []
        lex = (lexicon.where(F.col("word").isNotNull() & (F.length("word") > 0))
               .select(*[F.col(v).alias("_lv") for v in vcols], F.col("word").alias("_lw"),
                       F.col("tag").alias("_lt"),
                       (F.col("freq") if "freq" in lexicon.columns else F.lit(None)).cast("bigint").alias("_lf"))
               .withColumn("_la", atoms(F.col("_lw")))
               .persist(StorageLevel.MEMORY_AND_DISK))
        self._persisted = lex
        stats = lex.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("_la")).alias("k")).first()
        self.rows = int(stats["n"] or 0)
        self.max_atoms = max(int(stats["k"] or 1), 1)
        self.small = self.rows <= broadcast_limit
        self.tabular = self.rows <= min(broadcast_limit, TABLE_LIMIT)
        vkey = ["_lv"] if view_col else []
        self.long_heads: list[str] | None = None
        if self.max_atoms > SHORT_WINDOW:
            heads = (lex.where(F.size("_la") > SHORT_WINDOW).select(F.get(F.col("_la"), 0).alias("h"))
                     .distinct().limit(LONG_HEAD_LIMIT + 1).collect())
            if len(heads) <= LONG_HEAD_LIMIT:
                self.long_heads = sorted(r["h"] for r in heads)
        self.words = lex.select(*vkey, "_lw", "_lt", "_lf")
        self.heads = (lex.where(F.size("_la") >= 2)
                      .groupBy(*vkey, F.get(F.col("_la"), 0).alias("_lh"))
                      .agg(F.array_sort(F.collect_set(F.size("_la"))).alias("_lens")))

    @cached_property
    def filter_bits(self) -> int:
        return min(max(1 << (16 * self.rows).bit_length(), 64), MAX_FILTER_BITS)

    def filter_bit(self, view: Column | None, first: Column, second: Column, length: Column) -> Column:
        """The bit of the filter that stands for words of ``length`` atoms that begin with these two."""
        key = F.xxhash64(*([] if view is None else [view]), first, second, length)
        return key.bitwiseAND(F.lit(self.filter_bits - 1))

    def word_filter(self) -> DataFrame:
        """One row with ``bits``: an array of longs with the bits of all words."""
        view = F.col("_lv") if self.view_col else None
        bit = self.filter_bit(view, F.get("_la", F.lit(0)), F.get("_la", F.lit(1)), F.size("_la"))
        used = self._persisted.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("id")) \
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits"))
        every = used.sparkSession.range(self.filter_bits // 64).join(used, "id", "left").na.fill(0, ["bits"])
        return every.agg(F.sort_array(F.collect_list(F.struct("id", "bits"))).alias("b")).select(F.col("b.bits").alias("bits"))

    @cached_property
    def buckets(self) -> int:
        return 1 << max(self.rows, 1).bit_length()

    def bucket(self, view: Column | None, first: Column, second: Column) -> Column:
        """The place in the table of words that begin with these two atoms; ``second`` is null for words of one."""
        key = F.xxhash64(*([] if view is None else [view]), first, second)
        return key.bitwiseAND(F.lit(self.buckets - 1)).cast("int")

    @cached_property
    def table(self) -> DataFrame:
        """One row with ``words``: for each bucket its words (``k`` is minus their atoms), longest first, or null.

        It is worked out once, as every step of a plan would otherwise go through the long plan of the lexicon again.
        """
        view = F.col("_lv") if self.view_col else None
        word = F.struct((-F.size("_la")).alias("k"), F.col("_lw").alias("word"), F.col("_lt").alias("tag"),
                        (F.lit(None).cast("string") if view is None else view.cast("string")).alias("view"))
        used = self._persisted.groupBy(self.bucket(view, F.get("_la", F.lit(0)), F.get("_la", F.lit(1))).alias("id")) \
            .agg(F.sort_array(F.collect_list(word)).alias("words"))
        every = used.sparkSession.range(self.buckets).select(F.col("id").cast("int")).join(used, "id", "left")
        table = every.agg(F.sort_array(F.collect_list(F.struct("id", "words"))).alias("b")).select(F.col("b.words").alias("words"))
        return used.sparkSession.createDataFrame(table.toArrow(), table.schema)

    def release(self) -> None:
        self._persisted.unpersist()


def prepare(lexicon: DataFrame | PreparedLexicon, view_col: str | None) -> PreparedLexicon:
    lex = lexicon if isinstance(lexicon, PreparedLexicon) else PreparedLexicon(lexicon, view_col)
    if (view_col is None) != (lex.view_col is None):
        raise ValueError("text and lexicon must both use views or neither")
    return lex


def match_candidates(texts: DataFrame, gkeys: list[str], text_col: str, lex: PreparedLexicon,
                     view_col: str | None, prepartitioned: bool, only_matches: bool = False) -> DataFrame:
    """Every lexicon match and every single atom of every text, or ``only_matches``.

    Returns ``gkeys, p, k, cand, _hit, _lt, _lf``: a match of ``k`` atoms at 0-based
    atom position ``p`` (``_hit``, with its tag and frequency), or the single atom
    at ``p`` (``k = 1``). An empty text gives one row with NULL ``p``.
    """
    k_max = lex.max_atoms
    src = texts.where(F.col(text_col).isNotNull())

    def window_size(i: Column) -> Column:
        if lex.long_heads is None or k_max <= SHORT_WINDOW:
            return F.lit(k_max)
        if not lex.long_heads:
            return F.lit(SHORT_WINDOW)
        return F.when(F.get(F.col("_atoms"), i).isin(*lex.long_heads), F.lit(k_max)).otherwise(F.lit(SHORT_WINDOW))

    if not prepartitioned:
        src = src.repartition(F.col(gkeys[0]))
    # Bind the atom array through a generator so no later rule re-inlines the regex.
    bound = src.select(*gkeys, F.explode(F.array(atoms(F.col(text_col)))).alias("_atoms"))
    n = F.size("_atoms")
    windows = F.when(n > 0, F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(i.alias("p"), F.slice(F.col("_atoms"), i + 1, window_size(i)).alias("win")),
    )).otherwise(F.array().cast("array<struct<p:int,win:array<string>>>"))
    positions = bound.select(*gkeys, F.inline_outer(windows))
    if not lex.small:
        return _look_up_by_shuffle(positions, gkeys, lex, view_col, only_matches)

    head_cond = [F.get(F.col("win"), 0) == F.col("_lh")]
    if view_col:
        head_cond.append(F.col(view_col) == F.col("_lv"))
    with_heads = positions.join(F.broadcast(lex.heads), head_cond, "left")
    lens = F.concat(F.array(F.lit(1)),
                    F.filter(F.coalesce(F.col("_lens"), F.array().cast("array<int>")),
                             lambda x: x <= F.size(F.col("win"))))
    cands = with_heads.select(*gkeys, "p", "win", F.explode(lens).alias("k")) \
        .select(*gkeys, "p", "k", F.array_join(F.slice(F.col("win"), 1, F.col("k")), "").alias("cand"))

    word_cond = [F.col("cand") == F.col("_lw")]
    if view_col:
        word_cond.append(F.col(view_col) == F.col("_lv"))
    return (cands.join(F.broadcast(lex.words), word_cond, "left")
            .withColumn("_hit", F.col("_lw").isNotNull())
            .where(F.col("_hit") if only_matches else (F.col("k") == 1) | F.col("_hit"))
            .select(*gkeys, "p", "k", "cand", "_hit", "_lt", "_lf"))


def _look_up_by_shuffle(positions: DataFrame, gkeys: list[str], lex: PreparedLexicon, view_col: str | None,
                        only_matches: bool) -> DataFrame:
    """The matches and, unless ``only_matches``, single atoms of ``gkeys, p, win`` under a lexicon too large to broadcast."""
    view = F.col(view_col) if view_col else None
    # A word of one atom has no second one, whatever follows it in the text.
    bit = lambda k: lex.filter_bit(view, F.get("win", F.lit(0)), F.when(k > 1, F.get("win", F.lit(1))), k)
    known = lambda k: F.getbit(F.get("bits", F.shiftright(bit(k), 6).cast("int")), bit(k).bitwiseAND(F.lit(63)).cast("int")) == 1
    lengths = F.filter(F.sequence(F.lit(1), F.size("win")), known)
    salt = F.when(F.col("k") == 1, F.col("p") % ATOM_SALTS).otherwise(0)
    cands = positions.where("p is not null").withColumn("bits", lex.word_filter().scalar()) \
        .select(*gkeys, "p", "win", F.explode(lengths).alias("k")) \
        .select(*gkeys, "p", "k", F.array_join(F.slice("win", F.lit(1), F.col("k")), "").alias("cand"), salt.alias("salt"))
    salts = F.when(F.size(atoms(F.col("_lw"))) == 1, F.sequence(F.lit(0), F.lit(ATOM_SALTS - 1))).otherwise(F.array(F.lit(0)))
    words = lex.words.withColumn("_ls", F.explode(salts))
    same = [F.col("cand") == F.col("_lw"), F.col("salt") == F.col("_ls")] + ([view == F.col("_lv")] if view_col else [])
    found = cands.join(words, same).select(*gkeys, "p", "k", "cand", F.struct(F.lit(True).alias("_hit"), "_lt", "_lf").alias("m"))
    if only_matches:
        return found.select(*gkeys, "p", "k", "cand", "m.*")
    single = positions.select(*gkeys, "p", F.lit(1).alias("k"), F.get("win", F.lit(0)).alias("cand"), F.struct(
        F.lit(False).alias("_hit"), F.lit(None).cast("string").alias("_lt"), F.lit(None).cast("bigint").alias("_lf")).alias("m"))
    # An atom that is a word itself comes twice; its match counts.
    return found.unionAll(single).repartition(F.col(gkeys[0])).groupBy(*gkeys, "p", "k", "cand").agg(F.max("m").alias("m")) \
        .select(*gkeys, "p", "k", "cand", "m.*")


def with_clusters(rows: DataFrame, gkeys: list[str], length_col: str) -> DataFrame:
    """Number the clusters of overlapping spans of each text (``cid``, from 1).

    A position starts a cluster when no span from an earlier position reaches
    past it, so neither scanning nor segmenting has to look across it.
    """
    w = Window.partitionBy(*gkeys).orderBy("p")
    reach = F.max(F.col("p") + F.col(length_col)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("_start", (reach.isNull() | (reach <= F.col("p"))).cast("int"))
    return starts.withColumn("cid", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def assemble(folded: DataFrame, gkeys: list[str], out_col: str) -> DataFrame:
    """Concatenate per-cluster token arrays (``cid, toks``) into one array per text."""
    texts_out = folded.groupBy(*gkeys).agg(
        F.array_sort(F.collect_list(F.struct("cid", "toks"))).alias("parts"))
    tokens = F.flatten(F.transform("parts", lambda part: F.transform(
        part["toks"], lambda t: F.struct(t["word"].alias("word"), t["tag"].alias("tag")))))
    return texts_out.select(*gkeys, tokens.alias(out_col))


def _scan(texts: DataFrame, gkeys: list[str], text_col: str, lex: PreparedLexicon, view_col: str | None,
          out_col: str) -> DataFrame:
    """Tokenise each text in its own row, by the lexicon's hash table."""
    view = F.col(view_col) if view_col else None
    known = (lambda w: w["view"] == view) if view_col else (lambda w: F.lit(True))
    cut = F.col("_atoms")

    def longest(table: Column, atom: Column, i: Column) -> Column:
        long = F.filter(F.get(table, lex.bucket(view, atom, F.get(cut, i + 1))),
                        lambda w: (w["word"] == F.array_join(F.slice(cut, i + 1, -w["k"]), "")) & known(w))
        single = F.filter(F.get(table, lex.bucket(view, atom, F.lit(None).cast("string"))), lambda w: (w["word"] == atom) & known(w))
        other = F.struct(F.lit(-1).alias("k"), atom.alias("word"), default_tag(atom).alias("tag"), F.lit(None).cast("string").alias("view"))
        return F.coalesce(F.get(long, F.lit(0)), F.get(single, F.lit(0)), other)

    # A fold copies its state at every step, so the places where tokens begin are noted as bits, 64 to a number.
    found, last = F.col("_found"), F.size("_found") - 1

    def block(end: Column, b: Column) -> Column:
        bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i.bitwiseAND(F.lit(63)))
        return F.aggregate(F.sequence(b * 64, F.least(b * 64 + 63, last)), F.struct(end.alias("end"), F.lit(0).cast("long").alias("bits")),
                           lambda s, i: F.when(i < s["end"], s).otherwise(F.struct(
                               (i - F.get(found, i)["k"]).alias("end"), s["bits"].bitwiseOR(bit(i)).alias("bits"))))

    blocks = F.when(last >= 0, F.sequence(F.lit(0), F.shiftright(last, 6))).otherwise(F.array().cast("array<int>"))
    begins = F.aggregate(blocks, F.struct(F.lit(0).alias("end"), F.array().cast("array<bigint>").alias("bits")),
                         lambda s, b: let(block(s["end"], b), lambda own: F.struct(
                             own["end"].alias("end"), F.concat(s["bits"], F.array(own["bits"])).alias("bits"))),
                         lambda s: s["bits"])
    taken = let(begins, lambda bits: F.filter(found, lambda _, i: F.getbit(F.get(bits, F.shiftright(i, 6)), i.bitwiseAND(F.lit(63))) == 1))
    tokens = F.transform(taken, lambda w: F.struct(w["word"].alias("word"), w["tag"].alias("tag")))
    # Generators bind the arrays, so that no later rule puts their expressions where they are used.
    return texts.where(F.col(text_col).isNotNull()) \
        .select(*gkeys, F.explode_outer(F.array(atoms(F.col(text_col)))).alias("_atoms")).withColumn("_words", lex.table.scalar()) \
        .select(*gkeys, let(F.col("_words"), lambda table: F.transform(cut, lambda atom, i: longest(table, atom, i))).alias("_found")) \
        .select(*gkeys, F.explode_outer(F.array("_found")).alias("_found")) \
        .select(*gkeys, F.explode_outer(F.array(tokens)).alias(out_col))


def tokenize(texts: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame | PreparedLexicon,
             view_col: str | None = None, prepartitioned: bool = True,
             out_col: str = "tokens") -> DataFrame:
    """Tokenise ``text_col`` of every row with a non-NULL text.

    ``keys`` must identify a text. With ``view_col`` the lexicon holds one entry set
    per view and each text is matched against the view named in its row.
    Returns ``keys [+ view_col] + [out_col]`` with ``array<struct<word, tag>>``;
    an empty text gives ``[]``.
    """
    lex = prepare(lexicon, view_col)
    gkeys = list(keys) + ([view_col] if view_col else [])
    if lex.tabular:
        return _scan(texts, gkeys, text_col, lex, view_col, out_col)
    matched = match_candidates(texts, gkeys, text_col, lex, view_col, prepartitioned)

    rows = matched.select(
        *gkeys, "p", "k", F.col("cand").alias("word"),
        F.when(F.col("_hit"), F.col("_lt")).otherwise(default_tag(F.col("cand"))).alias("tag"))
    clustered = with_clusters(rows, gkeys, "k")

    # Longest first at each position: the fold takes the first candidate at every
    # position it reaches and skips the rest of that position.
    items = F.array_sort(F.collect_list(
        F.when(F.col("p").isNotNull(), F.struct("p", (-F.col("k")).alias("nk"), "word", "tag"))))
    per_cluster = clustered.groupBy(*gkeys, "cid").agg(items.alias("items"))
    init = F.struct(F.lit(-1).alias("end"), F.array().cast(TOKEN_ARRAY).alias("toks"))

    def step(acc: Column, x: Column) -> Column:
        take = F.struct((x["p"] - x["nk"]).alias("end"),
                        F.concat(acc["toks"], F.array(F.struct(x["p"].alias("p"), x["word"].alias("word"),
                                                               x["tag"].alias("tag")))).alias("toks"))
        return F.when(x["p"] >= acc["end"], take).otherwise(acc)

    folded = per_cluster.select(*gkeys, "cid", F.aggregate("items", init, step, lambda a: a["toks"]).alias("toks"))
    return assemble(folded, gkeys, out_col)
