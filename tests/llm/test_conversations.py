"""Repairs against a search through all edits. All turns here are made up for the test."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from marklink.llm.conversations import Conversation, Repair, repair_conversations

KIND = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost, initials and repaired turns of the best repair of ``(role, text, must go, truncated)``, by trying everything."""
    sound = re.compile("(s?(ua)+)?")
    best = {"": (0, "", ())}  # initials of the roles so far -> cost, edits, turns
    limit = 2 * len(turns) + 4

    def offer(to, roles, cost, edits, said):
        if len(roles) <= limit and re.fullmatch("s?(ua)*u?", roles) and (roles not in to or to[roles][:2] > (cost, edits)):
            to[roles] = (cost, edits, said)

    def insert(ways):
        for length in range(limit):
            for roles in [r for r in ways if len(r) == length]:
                cost, edits, said = ways[roles]
                for role in ("user", "assistant"):
                    offer(ways, roles + role[0], cost + 5, edits + "I", (*said, f"{role}:"))
        return ways

    best = insert(best)
    for role, text, drop, cut in turns:
        after = {}
        for roles, (cost, edits, said) in best.items():
            offer(after, roles, cost + 2, edits + "D", said)
            if not drop:
                offer(after, roles + role[:1] if role[:1] in ("s", "u", "a") else "x", cost + 5 * cut, edits + "K", (*said, f"{role}:{text}"))
                for new in ("user", "assistant"):
                    offer(after, roles + new[0], cost + 1 + 5 * cut, edits + "R", (*said, f"{new}:{text}"))
        best = insert(after)
    return min(way for roles, way in best.items() if sound.fullmatch(roles))


def checked(rows):
    """What is expected of one conversation's sorted ``(turn, role, text)``."""
    seen, turns, count = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        said = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            count[fault] += 1
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, edits, said = cheapest(turns)
    return count | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "cost": cost, "edits": edits,
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "sha256": sha256("\n".join(said).encode()).hexdigest()}


def test_equals_a_search_through_all_edits(spark):
    pick = random.Random(3)
    rows = []
    for conv in [*range(150), None]:
        for turn in range(pick.randint(1, 8)):
            rows.append((conv, pick.choice((turn, turn, turn, turn + 2, None)), pick.choice(("user", "assistant", "user", "assistant", "system", None, "tool")),
                         pick.choice((f"Yes {turn}.", f"No {turn}!", "Well?\n", "Same.", "cut of", "", " \t", None, "停。"))))
            rows += [rows[-1]] * (pick.random() < 0.1)
    turns = spark.createDataFrame(rows, KIND).withColumn("step", F.lit("x")).repartition(3)
    got = {r.conv_id: r.totals.asDict() for r in repair_conversations(turns).where("totals is not null").collect()}
    by_conv = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    order = lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode())
    assert got == {conv: checked(sorted(own, key=order)) for conv, own in by_conv.items()}


def test_edits_rebuild_the_conversation(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Bye."), (2, 0, "assistant", "Only.")]
    got = repair_conversations(spark.createDataFrame(rows, KIND)).orderBy("conv_id", "step").collect()
    assert [(r.conv_id, r.edit, r.turn, r.role) for r in got if r.totals is None] == [
        (1, "Delete", 0, "user"), (1, "Keep", 1, "user"), (1, "Keep", 2, "assistant"), (2, "Delete", 0, "assistant")]
    assert repair_conversations(spark.createDataFrame([], KIND)).count() == 0


def test_long_conversations_keep_few_edits_in_memory():
    search, most = Repair(), 0
    for turn in range(20_000):
        role = ("user", "assistant")[turn % 2] if turn % 7 else "user"
        for _ in search.add(turn, role, "Text.", False, turn % 11 == 0):
            pass
        most = max(most, search.pending)
    assert most < 50


def test_a_conversation_without_known_roles_takes_linear_time():
    talk = Conversation(1)
    rows = sum(1 for turn in range(30_001) for _ in talk.add(turn, "tool", f"{turn}.", False))
    *rest, last = talk.finish()
    assert last[-1]["edits"] == "D" + "R" * 30_000 and last[-1]["cost"] == 30_002 and rows + len(rest) == 30_001
