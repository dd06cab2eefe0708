"""All conversations here are made up for the tests."""

import hashlib
import itertools
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from baobab.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def every_edit(rows, most_inserts=3):
    """All ways to edit a short conversation, found by trying everything: (cost, audit)."""

    def go(rest, initials, cost, audit, inserts):
        if not rest and re.fullmatch("(s?(ua)+)?", initials):
            yield cost, audit
        if inserts < most_inserts:
            for role in "ua":
                yield from go(rest, initials + role, cost + 2, audit + "I", inserts + 1)
        if rest:
            (initial, unusable, truncated), *later = rest
            yield from go(later, initials, cost + 3, audit + "D", inserts)
            if not unusable:
                yield from go(later, initials + (initial or "?"), cost + truncated, audit + "K", inserts)
                for role in "ua":
                    yield from go(later, initials + role, cost + 2 + truncated, audit + "R", inserts)

    return min(go(rows, "", 0, "", 0))


@settings(deadline=None, max_examples=80)
@given(st.lists(st.tuples(st.sampled_from(["s", "u", "a", "t", ""]), st.booleans(), st.booleans()), max_size=4))
def test_search_equals_trying_everything(rows):
    assert repair.cheapest_edits(rows, repair.NOTHING, repair.COMPLETE) == every_edit(rows)


def direct(rows):
    """Report of one conversation by a table over all rows and last roles; rows are (turn, role, text)."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    turns = {t for t, *_ in rows if t is not None}
    best, follows = {"": (0, "", ())}, {"": "su", "s": "u", "u": "a", "a": "u"}

    def insert(found):
        for _ in range(4):
            for last, (cost, audit, out) in list(found.items()):
                new = "a" if last == "u" else "u"
                way = (cost + 2, audit + "I", (*out, {"u": "user:", "a": "assistant:"}[new]))
                found[new] = min(found.get(new, way), way)
        return found

    insert(best)
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, out) in best.items():
            ways = [(last, cost + 3, audit + "D", out)]
            if fault not in ("blank", "duplicate"):
                extra, new = fault == "truncated", "a" if last == "u" else "u"
                ways.append((new, cost + 2 + extra, audit + "R", (*out, {"u": "user:", "a": "assistant:"}[new] + text)))
                if role[:1] and role[:1] in follows[last]:
                    ways.append((role[:1], cost + extra, audit + "K", (*out, f"{role}:{text}")))
            for to, *way in ways:
                after[to] = min(after.get(to, tuple(way)), tuple(way))
        best = insert(after)
    cost, audit, out = min(v for k, v in best.items() if k in ("", "a"))
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows)),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest(),
    }, out


def conversations(rows):
    found = defaultdict(list)
    for r in rows:
        found[r["conv_id"]].append((r["turn"], r["role"], r["text"]))
    return found


@pytest.fixture(scope="module")
def odd_conversations(spark, odd):
    return spark.read.parquet(f"{odd}/conversations.parquet")


def test_odd_conversations_equal_the_direct_table(odd_conversations):
    plans = repair.plan_repairs(odd_conversations).cache()
    got = {r["conv_id"]: r.asDict() for r in plans.collect()}
    rows = conversations(odd_conversations.collect())
    assert got == {c: {"conv_id": c, **direct(r)[0]} for c, r in rows.items()}
    repaired = conversations(repair.apply_repairs(odd_conversations, plans).collect())
    for c, r in rows.items():
        assert tuple(f"{role}:{text}" for _, role, text in sorted(repaired[c])) == direct(r)[1]


def test_long_conversation_in_sections(spark):
    roles = ["system", "user", "assistant", "user", "tool", "assistant", "assistant"]
    rows = [(1, i * 2, roles[i * i % 7], f"Line {i % 190}" + ". "[i % 3 == 0]) for i in range(500)]
    got = repair.plan_repairs(spark.createDataFrame(rows, SCHEMA)).first().asDict()
    assert got == {"conv_id": 1, **direct([r[1:] for r in rows])[0]}


def test_missing_and_empty_values(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hello."), (2, None, "", ""), (3, None, "user", "x" * 2_000_000), (3, 5, "user", "x" * 2_000_000)]
    data = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'a' AS message", "1 AS first", "2 AS repeated", "'x' AS audit")
    got = {r["conv_id"]: r.asDict() for r in repair.plan_repairs(data).collect()}
    assert got == {c: {"conv_id": c, **direct(r)[0]} for c, r in conversations(data.collect()).items()}
    assert repair.plan_repairs(data.limit(0)).collect() == []
    assert repair.apply_repairs(data, repair.plan_repairs(data)).where("conv_id = 2").count() == 0
