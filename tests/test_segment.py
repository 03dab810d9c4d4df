"""Statistical segmentation against a plain dynamic programme and against all ways to cut a text."""

import math
from marklink.operators.recognition import stack_texts
from marklink.plans.mentions import FIELDS
from marklink.sources.dictionaries import load_word_pairs


def _score(words, lexicon, pairs, total, weight=100.0):
    """Logarithm of the probability of a succession of words."""
    alone = lambda w: ((lexicon.get(w, (None, 0))[1] or 0) + 1) / total
    begun = {}
    for (first, _), n in pairs.items():
        begun[first] = begun.get(first, 0) + n
    return sum(math.log(alone(w) if i == 0 else
                        (pairs.get((words[i - 1], w), 0) + weight * alone(w)) / (begun.get(words[i - 1], 0) + weight))
               for i, w in enumerate(words))


def _ways(atoms, lexicon):
    """All ways to put atoms together to words."""
    if not atoms:
        yield []
    for k in range(1, len(atoms) + 1):
        word = "".join(atoms[:k])
        if k == 1 or word in lexicon:
            for rest in _ways(atoms[k:], lexicon):
                yield [word, *rest]


def test_word_pair_lines(spark):
    lines = ["的@研究\t5", "的@研究 7", "a b@c 3\r", "", "  ", "x@y", "@@的 2", "no pair 4", "v@@ 6  "]
    raw = spark.createDataFrame([*enumerate(lines, 1)], "line_no long, line string")
    assert {tuple(r) for r in load_word_pairs(raw).collect()} == {("的", "研究", 7), ("a b", "c", 3), ("@", "的", 2), ("v", "@", 6)}
