"""Find secrets in texts, and drop false findings with a random forest.

Candidates are long runs of key-like characters with a digit, and all values that are announced as a secret.
Length, changes between kinds of characters, the share covered by known words,
the path and the neighbouring words describe each; a forest trained on labelled
findings decides. Everything runs on built-in functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.session import checkpoint_dir

#: Labelled findings that a forest is trained on, and the number of words in its dictionary.
TRAINING_ROWS, DICTIONARY_WORDS = 20_000, 5_000

#: A run of at least 16 key-like characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
#: A value of six characters or more after the name of a secret, within one word or up to two words later.
ANNOUNCED = (r"""(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key)["']?\s?[:=]\s?["']?"""
             r"""([^\s"'<>]{5,}[^\s"'<>,;.])["'<>,;.]*""")
SECRET_CUES = r"(?i)passw|passphrase|pwd|secret|token|api.?key|auth|bearer|credential|private|access.?key"
HARMLESS_CUES = r"(?i)sha[0-9]*\b|md5|checksum|digest|commit|revision|uuid|guid|etag|version|build|serial"
HARMLESS_PATHS = r"(?i)(^|[/_.-])(tests?|examples?|samples?|mocks?|fixtures?|docs?|lock)([/_.-]|$)"

FEATURES = ["length", "transitions", "digits", "coverage", "slashes", "secret_cue", "harmless_cue", "harmless_path"]


def find_candidates(documents: DataFrame) -> DataFrame:
    """Candidates in each text: ``doc_id, path, word_no, value, before, after``.

    ``documents`` holds ``doc_id, text`` and may hold ``path``. ``word_no`` counts blank-separated words from 0,
    ``before`` is what precedes the value in its word and the two words before, ``after`` likewise the next two.
    """
    path = F.col("path").cast("string") if "path" in documents.columns else F.lit(None).cast("string")
    words = documents.select("doc_id", path.alias("path"), "text").where(F.col("text").rlike(f"{CANDIDATE}|{ANNOUNCED}")) \
        .select("doc_id", "path", F.split("text", r"\s+").alias("words"))
    each = words.select("doc_id", "path", "words", F.posexplode("words").alias("word_no", "word"))
    here = F.concat_ws(" ", *[F.get("words", F.col("word_no") - k) for k in (2, 1)], "word")  # "token = value" is three words
    told = F.regexp_extract_all(here, F.lit(ANNOUNCED + "$"), F.lit(1))
    runs = F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))
    # What is announced counts whole, not also as the runs within it.
    found = each.where(F.col("word").rlike(CANDIDATE) | here.rlike(ANNOUNCED + "$")).withColumn("value", F.explode(F.concat(
        told, F.filter(runs, lambda run: ~F.exists(told, lambda value: F.contains(value, run))))))
    near = lambda *steps: [F.get("words", F.col("word_no") + k) for k in steps]
    return found.select(
        "doc_id", "path", "word_no", "value",
        F.concat_ws(" ", *near(-2, -1), F.expr("substring_index(word, value, 1)")).alias("before"),
        F.concat_ws(" ", *near(1, 2)).alias("after"))


def common_words(documents: DataFrame, n: int = DICTIONARY_WORDS) -> DataFrame:
    """One row with ``dictionary``: the most frequent words of three letters or more, in lower case."""
    letters = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word") > 2)
    return letters.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n) \
        .agg(F.collect_list("word").alias("dictionary"))


def describe(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's ``features`` to candidates."""
    value = F.col("value")
    flag = lambda column, cues: F.coalesce(F.col(column).rlike(cues), F.lit(False)).cast("double")
    known = F.aggregate(F.filter(F.col("parts"), lambda p: F.array_contains("dictionary", p)), F.lit(0),
                        lambda n, p: n + F.length(p))
    change = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    described = candidates.withColumn("parts", F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))) \
        .withColumn("dictionary", dictionary.scalar()).withColumns({
            "length": F.length(value).cast("double"),
            "transitions": F.regexp_count(value, F.lit(change)) / F.length(value),
            "digits": F.regexp_count(value, F.lit("[0-9]")) / F.length(value),
            "coverage": known / F.length(value),
            "slashes": F.regexp_count(value, F.lit("/")).cast("double"),
            "secret_cue": flag("before", SECRET_CUES), "harmless_cue": flag("before", HARMLESS_CUES),
            "harmless_path": flag("path", HARMLESS_PATHS)}).drop("dictionary", "parts")
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)


def train(findings: DataFrame, dictionary: DataFrame, rows: int = TRAINING_ROWS) -> RandomForestClassificationModel | float:
    """A forest trained on labelled findings: candidates with ``is_secret`` (rows without a label are ignored).

    At most ``rows`` findings are used, those with the smallest hashes of their values. If all of them have the same
    label, there is nothing to learn, and the result is the probability that goes with it (0 without any finding).
    """
    labelled = findings.where("is_secret is not null and value is not null") \
        .orderBy(F.xxhash64("value", "before"), "value", "before").limit(rows)
    checkpoint_dir(findings.sparkSession)
    described = describe(labelled, dictionary).select("features", F.col("is_secret").cast("double").alias("label"))
    described = described.checkpoint()  # read several times
    labels = [r["label"] for r in described.select("label").distinct().collect()]
    if len(labels) < 2:
        return sum(labels, 0.0)
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=5).fit(described)


def scan_secrets(documents: DataFrame, model: RandomForestClassificationModel | float, dictionary: DataFrame,
                 least: float = 0.5) -> DataFrame:
    """Findings in all documents that are likely secrets: ``doc_id, word_no, value, probability``.

    A null, empty or plain text has none; a value that occurs twice is found twice.
    """
    found = find_candidates(documents)
    if isinstance(model, float):
        scored = found.withColumn("probability", F.lit(model))
    else:
        scored = model.transform(describe(found, dictionary)).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("doc_id", "word_no", "value", "probability") \
        .where(F.col("probability") >= least)
