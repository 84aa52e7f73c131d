"""Conversation repair against a search over all repairs. All conversations here are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from quote_engine.llm.conversation_repair import cheapest_edits, repair_conversations, report_conversations


def every_repair(turns):
    """The cheapest (cost, edits) that gives a sound conversation, by trying all edits of each turn."""
    open_paths = {"": (0, "")}
    step = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_inserts(paths):
        for _ in range(4):
            for end, (cost, edits) in list(paths.items()):
                paths[step[end]] = min(paths.get(step[end], (10**9, "")), (cost + 2, edits + "I"))
        return paths

    for role, fault in turns:
        after = {}
        for end, (cost, edits) in with_inserts(open_paths).items():
            ways = [(end, 3, "D")]
            if fault in ("", "truncated"):
                extra = int(fault == "truncated")
                ways.append((step[end], 2 + extra, "R"))
                if role == step[end] or (role == "s" and end == ""):
                    ways.append((role, extra, "K"))
            for then, more, edit in ways:
                after[then] = min(after.get(then, (10**9, "")), (cost + more, edits + edit))
        open_paths = after
    return min(path for end, path in with_inserts(open_paths).items() if end in ("", "a"))


def test_cheapest_edits_of_random_conversations():
    rng = random.Random(2)
    for _ in range(3000):
        turns = [(rng.choice("suauax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(1, 9))]
        assert cheapest_edits(turns) == every_repair(turns)[::-1]


def test_long_conversations_take_one_pass():
    turns = [("ua"[n % 2] if n % 7 else "x", "blank" if n % 11 == 0 else "") for n in range(20_000)]
    edits, cost = cheapest_edits(turns)
    assert len(edits.replace("I", "")) == len(turns) and cost > 0


def plain_report(rows):
    """A conversation's report, row by row."""
    seen, turns, kept = set(), [], []
    for _, role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, edits = every_repair(turns)
    at, wanted = iter(rows), "user"
    for edit in edits:
        _, role, text = next(at) if edit != "I" else (None, None, "")
        if edit != "D":
            role = role if edit == "K" else wanted
            kept.append(f"{role}:{text}")
            wanted = "assistant" if role[0] == "u" else "user"
    faults = [fault for _, fault in turns]
    known = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:], strict=False))
    counts = gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost
    return *counts, edits, hashlib.sha256("\n".join(kept).encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/conversations.parquet").withColumnRenamed("conv_id", "conversation")
    extra = [(900, None, None, None), (900, None, None, None), (901, 5, "system", "Only a rule."), (None, 1, "user", "Hi.")]
    extra += [(902, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}." * (1 + 3000 * (n == 3))) for n in range(6)]
    return table.unionByName(spark.createDataFrame(extra, table.schema))


def test_reports_and_repaired_turns(conversations):
    rows = defaultdict(list)
    for row in conversations.collect():
        text = " " if row["text"] is None else row["text"]
        rows[row["conversation"]].append((row["turn"], row["role"] or " ", text))
    for turns in rows.values():
        turns.sort(key=lambda r: (r[0] is not None, r[0], r[1], hashlib.md5(r[2].encode()).digest()))
    found = report_conversations(conversations, "conversation").collect()
    assert {row["conversation"]: tuple(row)[1:] for row in found} == {key: plain_report(turns) for key, turns in rows.items()}
    assert len(found) == len(rows)

    repaired = defaultdict(list)
    for row in repair_conversations(conversations, "conversation").collect():
        repaired[row["conversation"]].append((row["place"], row["role"], row["text"]))
    for row in found:
        turns = sorted(repaired[row["conversation"]])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in turns))
        lines = "\n".join(f"{role}:{text}" for _, role, text in turns)
        assert hashlib.sha256(lines.encode()).hexdigest() == row["repaired_sha256"]
    assert repaired[902] and not repaired[900]


def test_empty_table(conversations):
    assert report_conversations(conversations.limit(0), "conversation").count() == 0
    assert repair_conversations(conversations.limit(0), "conversation").count() == 0
