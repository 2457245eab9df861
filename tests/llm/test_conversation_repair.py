"""The cheapest repair equals a search through all edits; all conversations are made up for the test."""

from __future__ import annotations

import random
from functools import cache
from hashlib import sha256
from itertools import product

import pytest

from bizlens.llm import conversation_repair as repair

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def roles_of(length):
    """Initials of a sound conversation with this many turns, or None."""
    return None if length == 1 else "s" * (length % 2) + "ua" * (length // 2)


@cache
def searched(kinds):
    """Cheapest cost and edits of turns given as (initial, fault), by trying all of them."""
    best = None
    gaps = ["", "I", "II"]
    for edits in product(*[("D",) if fault in ("blank", "duplicate") else "KRD" for _, fault in kinds]):
        for holes in product(gaps, repeat=len(kinds) + 1):
            audit = "".join(h + e for h, e in zip(holes, edits)) + holes[-1]
            places = roles_of(len(audit) - audit.count("D"))
            if places is None:
                continue
            cost, place, turn, fits = 0, 0, 0, True
            for edit in audit:
                cost += COSTS[edit]
                if edit != "I":
                    cost += kinds[turn][1] == "truncated" and edit != "D"
                    fits &= edit != "K" or kinds[turn][0] == places[place]
                    turn += 1
                if edit in "IR":
                    fits &= places[place] != "s"
                place += edit != "D"
            if fits and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def expected(turns):
    """Counts, edits and repaired turns of (turn, role, text) rows in order."""
    seen, kinds = set(), []
    for _, role, text in turns:
        said = (text or "").strip(" \t\n\x0b\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        kinds.append(((role or "-")[0], fault))
    cost, audit = searched(tuple(kinds)) if kinds else (0, "")
    places, left, out = roles_of(len(audit) - audit.count("D")), list(turns), []
    for edit in audit:
        _, role, text = left.pop(0) if edit != "I" else (None, None, "")
        if edit != "D":
            out.append((role if edit == "K" else {"u": "user", "a": "assistant"}[places[len(out)]], text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = ["".join(p) for p in zip([k[0] for k in kinds], [k[0] for k in kinds[1:]])]
    faults = [k[1] for k in kinds]
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), out


def made_up(n, longest=4):
    pick = random.Random(8)
    texts = ["Well.", "Why?", "cut off", "", " \n", None, "Yes! ", "no end,"]
    out = {}
    for name in range(n):
        numbers = sorted(pick.choices(range(12), k=pick.randrange(longest + 1)))
        numbers = sorted(set(numbers))
        rows = [(None if pick.random() < 0.03 and k == 0 else t, pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), pick.choice(texts)) for k, t in enumerate(numbers)]
        out[name] = rows
    return out


@pytest.mark.parametrize("chunk", [4096, 2])
def test_equals_a_search_through_all_edits(spark, monkeypatch, chunk):
    monkeypatch.setattr(repair, "CHUNK", chunk)  # with two turns a chunk, most conversations are cut
    talks = made_up(250)
    talks[999] = [(1, "user", "Again."), (1, "user", "Again."), (2, "assistant", "So."), (2, "assistant", "So.")]
    rows = [(name, *row, "x") for name, turns in talks.items() for row in turns]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, mark string")
    names = spark.createDataFrame([(name,) for name in talks], "conv_id long")
    plans = repair.repair_plans(turns, names).checkpoint()
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(turns, plans).collect()}
    repaired = {}
    for r in sorted(repair.repaired_turns(turns, plans).collect(), key=lambda r: (r.conv_id, r.turn)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for name, rows in talks.items():
        want, turns_left = expected(rows)
        assert got[name] == want, (name, rows)
        assert repaired.get(name, []) == turns_left
        assert digests[name] == sha256("\n".join(f"{r}:{t}" for r, t in turns_left).encode()).hexdigest()


def test_a_long_conversation_and_no_rows(spark):
    rows = [(None, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(1, 9002)]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    plan = repair.repair_plans(turns).collect()
    assert [tuple(r) for r in plan] == [(None, 0, 0, 0, 0, 0, 2, "K" * 9001 + "I")]
    assert repair.repair_plans(turns.limit(0)).collect() == []


def test_grammar_restores_its_passages():
    pick = random.Random(4)
    passages = [bytes(pick.choices(range(9), k=pick.randrange(1, 30))) for _ in range(300)] + [bytes([2] * 50)]
    plain = []
    for passage in passages:
        matrix = repair.TURNS[passage[0]]
        for symbol in passage[1:]:
            matrix = repair.times(matrix, repair.TURNS[symbol])
        plain.append([{e: (c, repair.text_of(a)) for e, (c, a) in row.items()} for row in matrix])
    found = [[{e: (c, repair.text_of(a)) for e, (c, a) in row.items()} for row in m] for m in repair.passage_matrices(passages)]
    assert found == plain
