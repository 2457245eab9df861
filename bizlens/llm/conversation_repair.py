"""The cheapest repair of conversations whose turns were lost, doubled, emptied or given to the wrong speaker.

A sound conversation may begin with a system turn; then user and assistant
speak in turn, and the assistant has the last word. Turns can be kept, given
another role or deleted, and empty turns can be inserted, each at a price.

What a turn costs depends on its role and fault alone, and on who spoke last.
So each kind of turn is a small matrix: from every speaker before it to every
one after it, the lowest price and the edits that reach it. Multiplied in the
min-plus way, matrices of neighbouring turns give that of the passage. The
same passages occur in very many conversations. The passages of a task are
therefore compressed together into a grammar (Re-Pair: the most frequent pair
of neighbours becomes a new symbol, again and again), and each rule's matrix
is computed once from its two parts. A rule's edits are a rope that shares
those of its parts.

A conversation longer than a chunk is cut, and its chunks' matrices are
multiplied in order, so a very long one fills many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.runs import key_runs
from bizlens.llm.stages import stage
from bizlens.operators.ordering import numbered

CHUNK = 4096
#: Symbols of different passages that are compressed together.
GRAMMAR_SYMBOLS = 1 << 15
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Who may follow whom; 0 is nobody yet, 1 system, 2 user, 3 assistant.
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
#: Empty turns needed after the last speaker.
CLOSING = {0: "", 1: INSERT * 2, 2: INSERT, 3: ""}
SPACE = " \t\n\x0b\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
MUST_GO = 8
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Rope = str | tuple
#: Per speaker before, each speaker after with the lowest cost and its edits.
Matrix = list[dict[int, tuple[int, Rope]]]


def precedes(a: Rope, b: Rope) -> bool:
    """Whether the text of one rope comes before that of another; parts that both share are not looked into."""
    x, y = [a], [b]
    while x and y:
        p, q = x.pop(), y.pop()
        if p is q:
            continue
        if isinstance(p, tuple):
            x += p[::-1]
            y.append(q)
        elif isinstance(q, tuple):
            y += q[::-1]
            x.append(p)
        else:
            both = min(len(p), len(q))
            if p[:both] != q[:both]:
                return p < q
            x += [p[both:]] * (len(p) > both)
            y += [q[both:]] * (len(q) > both)
    return any(isinstance(q, tuple) or q for q in y)


def text_of(rope: Rope) -> str:
    out, rest = [], [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, tuple):
            rest += part[::-1]
        else:
            out.append(part)
    return "".join(out)


def offer(row: dict, end: int, cost: int, edits: Rope) -> None:
    """Keep the cheaper way to an end, and of equally cheap ones the first in the alphabet."""
    best = row.get(end)
    if best is None or cost < best[0] or (cost == best[0] and precedes(edits, best[1])):
        row[end] = (cost, edits)


def times(first: Matrix, second: Matrix) -> Matrix:
    """The matrix of two passages in a row.

    All edits of a passage have one letter for each turn and end with that of
    its last, so none is the beginning of another, and the first in the
    alphabet consists of the first of both parts.
    """
    out: Matrix = []
    for row in first:
        new: dict[int, tuple[int, Rope]] = {}
        for middle, (cost, edits) in row.items():
            for end, (more, further) in second[middle].items():
                offer(new, end, cost + more, (edits, further) if edits else further)
        out.append(new)
    return out


def turn_matrix(symbol: int) -> Matrix:
    """Edits of one turn with the empty turns inserted before it; ``symbol`` holds its role and fault."""
    role, truncated = symbol // 2, symbol % 2 * TRUNCATED_COST
    out: Matrix = []
    for start in range(4):
        row: dict[int, tuple[int, Rope]] = {}
        reached, speakers = {start: ""}, [start]
        for speaker in speakers:
            for to in NEXT[speaker]:
                if to != 1 and to not in reached:
                    reached[to] = reached[speaker] + INSERT
                    speakers.append(to)
        out.append(row)
        for speaker, inserted in reached.items():
            paid = INSERT_COST * len(inserted)
            offer(row, speaker, paid + DELETE_COST, inserted + DELETE)
            for to in NEXT[speaker] if symbol != MUST_GO else ():
                if to == role:
                    offer(row, to, paid + truncated, inserted + KEEP)
                elif to != 1:
                    offer(row, to, paid + truncated + REROLE_COST, inserted + REROLE)
    return out


TURNS = [turn_matrix(symbol) for symbol in range(MUST_GO + 1)]


def re_pair(symbols: np.ndarray, alphabet: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Replace the most frequent pair by a new symbol until no pair occurs twice; -1 divides passages."""
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        span = alphabet + len(rules)
        inside = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
        pairs = symbols[inside] * span + symbols[inside + 1]
        kinds, counts = np.unique(pairs, return_counts=True)
        if not len(kinds) or counts.max() < 2:
            break
        best = int(kinds[counts.argmax()])
        first = inside[pairs == best]
        k = np.arange(len(first))
        joined = np.append(False, np.diff(first) == 1)
        first = first[(k - np.maximum.accumulate(np.where(joined, 0, k))) % 2 == 0]
        symbols[first] = span
        symbols = np.delete(symbols, first + 1)
        rules.append(divmod(best, span))
    return rules, symbols


def passage_matrices(passages: list[bytes]) -> list[Matrix]:
    """The matrix of each passage, a string of turn symbols, by one grammar for all of them."""
    flat = np.frombuffer(b"\xff".join(passages), np.int8).astype(np.int64)
    rules, symbols = re_pair(flat, MUST_GO + 1)
    known = list(TURNS)
    for left, right in rules:
        known.append(times(known[left], known[right]))
    out = []
    for part in np.split(symbols, np.flatnonzero(symbols < 0)):
        first, *rest = part[part >= 0].tolist()
        matrix = known[first]
        for symbol in rest:
            matrix = times(matrix, known[symbol])
        out.append(matrix)
    return out


WAYS = "array<struct<start: int, end: int, cost: long, audit: string>>"
CHUNKS = f"name long, chunk long, blank long, duplicate long, truncated long, illegal long, roles array<int>, turns array<long>, distinct_turns long, ways {WAYS}"


def _described(rows: pa.Table) -> tuple[dict, bytes]:
    """What a chunk adds to its conversation's counts, and its turn symbols."""
    role, fault = (rows.column(c).to_numpy().astype(np.int64) for c in ("role", "fault"))
    turns = rows.column("turn").drop_null().to_numpy()
    sound = np.isin(role[:-1] * 4 + role[1:], [4 * a + b for a in NEXT if a for b in NEXT[a]])
    counts = np.bincount(fault, minlength=4)
    out = {"name": rows.column("name")[0].as_py(), "chunk": rows.column("chunk")[0].as_py(), "blank": counts[BLANK], "duplicate": counts[DUPLICATE], "truncated": counts[TRUNCATED], "illegal": (~sound).sum()}
    out |= {"roles": [role[0], role[-1]], "turns": [turns[0], turns[-1]] if len(turns) else [], "distinct_turns": len(np.unique(turns))}
    return out, np.where((fault == BLANK) | (fault == DUPLICATE), MUST_GO, role * 2 + (fault == TRUNCATED)).astype(np.int8).tobytes()


def _chunk_rows(held: list[tuple[dict, bytes]], schema: pa.Schema) -> pa.RecordBatch:
    kinds = list({symbols: None for _, symbols in held})
    solved = dict(zip(kinds, passage_matrices(kinds)))
    out = []
    for row, symbols in held:
        starts = [0] if row["chunk"] == 0 else range(4)
        ways = [{"start": s, "end": e, "cost": cost, "audit": text_of(edits)} for s in starts for e, (cost, edits) in solved[symbols][s].items()]
        out.append(row | {"ways": ways})
    return pa.RecordBatch.from_pylist(out, schema)


def _chunks(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kinds, size = [], set(), 0
        for rows in key_runs(batches, ["name", "chunk"]):
            held.append(_described(rows))
            symbols = held[-1][1]
            size += len(symbols) * (symbols not in kinds)
            kinds.add(symbols)
            if size >= GRAMMAR_SYMBOLS or len(held) >= GRAMMAR_SYMBOLS:
                yield _chunk_rows(held, schema)
                held, kinds, size = [], set(), 0
        if held:
            yield _chunk_rows(held, schema)

    return run


def _plans(schema: pa.Schema):
    """Multiply the chunks of each conversation in order."""

    def finished(total: dict, turns: list[int], front: dict) -> dict:
        best: dict[int, tuple[int, Rope]] = {}
        for speaker, (cost, edits) in front.items():
            offer(best, 0, cost + INSERT_COST * len(CLOSING[speaker]), (edits, CLOSING[speaker]))
        cost, edits = best[0]
        return total | {"gaps": turns[1] - turns[0] + 1 - total["distinct"] if turns else 0, "cost": cost, "audit": text_of(edits)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, turns, front, role = None, [], {}, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                matrix: Matrix = [{} for _ in range(4)]
                for way in row["ways"]:
                    matrix[way["start"]][way["end"]] = (way["cost"], way["audit"])
                if row["chunk"] == 0:
                    if total:
                        out.append(finished(total, turns, front))
                    total = {"name": row["name"], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "distinct": 0}
                    turns, front = [], {0: (0, "")}
                else:
                    total["illegal"] += row["roles"][0] not in NEXT.get(role, ()) or role == 0
                front = times([front], matrix)[0]
                role = row["roles"][1]
                for count in ("blank", "duplicate", "truncated", "illegal"):
                    total[count] += row[count]
                total["distinct"] += row["distinct_turns"] - bool(turns and row["turns"] and turns[1] == row["turns"][0])
                turns = [(turns or row["turns"])[0], row["turns"][1]] if row["turns"] else turns
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
        if total:
            yield pa.RecordBatch.from_pylist([finished(total, turns, front)], schema)

    return run


def _mark() -> Column:
    """A digest of a turn's role and text."""
    role = F.coalesce("role", F.lit(""))
    return F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce("text", F.lit(""))), 256)


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults and the cheapest edits that make it sound.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further
    columns are ignored. Turns are taken in the order of ``turn``, missing
    numbers first, equal ones by role and a digest of role and text.
    ``conversations`` names conversations (``conv_id``) to list even if all
    their turns are missing.

    ``gaps`` counts missing turn numbers. Each turn has one fault at most:
    ``blank`` (nothing but white space, or no text), ``duplicate`` (an earlier
    turn has the same role and text) or ``truncated`` (no full stop, question
    or exclamation mark at its end). ``illegal`` counts neighbours of which
    the second may not follow the first, told by the first letters of their
    roles. ``audit`` has a letter for each edit: K keeps a turn, R gives it
    another role, D deletes it and I inserts an empty one. Of equally cheap
    edits the first in the alphabet are taken. An unknown role is never kept.
    An empty table gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    fault = F.when(said == "", BLANK).when(F.substring(said, -1, 1).isin(*".!?"), SOUND).otherwise(TRUNCATED)
    slim = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("who"), _mark().alias("mark"), role.alias("role"), fault.alias("fault"))
    rows = stage(numbered(slim, "conv_id", ["turn", "who", "mark"]).drop("who", "size"), "turns")

    first = rows.groupBy("name", "mark").agg(F.min("pos").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = (F.col("pos") > F.col("first")) & (F.col("fault") != BLANK)
    dealt = rows.join(first, ["name", "mark"], "left").select("name", F.floor(F.col("pos") / CHUNK).alias("chunk"), "pos", "turn", "role", F.when(again, DUPLICATE).otherwise(F.col("fault")).alias("fault"))
    dealt = dealt.repartition("name", "chunk").sortWithinPartitions("name", "chunk", "pos")
    chunks = dealt.mapInArrow(_chunks(to_arrow_schema(StructType.fromDDL(CHUNKS))), CHUNKS)
    plan = f"name long, {PLAN}"
    plans = chunks.repartition("name").sortWithinPartitions("name", "chunk").mapInArrow(_plans(to_arrow_schema(StructType.fromDDL(plan))), plan)
    named = rows.where("pos = 0").select("conv_id", "name").join(plans, "name").drop("name")
    if conversations is None:
        return named
    wanted = conversations.select(F.col("conv_id").alias("wanted")).distinct()
    known = wanted.join(named, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("wanted", "conv_id")
    return known.na.fill(0).na.fill("", ["audit"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each repaired turn as (conversation, position, role, text), and (conversation, None, None, None) after its last."""
    conversation, audit, at, place, odd = None, None, 0, 0, 0

    def inserted():
        nonlocal at, place
        while audit[at : at + 1] == INSERT:
            yield conversation, place, speaker(), ""
            at, place = at + 1, place + 1

    def speaker() -> str:
        return "assistant" if (place - odd) % 2 else "user"

    for batch in batches:
        for row in batch.to_pylist():
            if row["is_turn"]:
                yield from inserted()
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    yield conversation, place, row["role"] if edit == KEEP else speaker(), row["text"]
                    place += 1
                continue
            if audit is not None:
                yield from inserted()
                yield conversation, None, None, None
            conversation, audit, at, place = row["conv_id"], row["text"], 0, 0
            odd = (len(audit) - audit.count(DELETE)) % 2
    if audit is not None:
        yield from inserted()
        yield conversation, None, None, None


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns in order behind their conversation's edits, so that tasks can follow them row by row."""
    turn = F.col("turn").cast("long").alias("turn")
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), turn, "role", _mark().alias("mark"), "text")
    heads = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("mark"), F.col("audit").alias("text"))
    return heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", F.coalesce("role", F.lit("")), "mark")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`repair_plans`: ``conv_id``, ``turn`` (from 0), ``role``, ``text``."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        held = []
        for row in _repaired(batches):
            if row[1] is not None:
                held.append(row)
            if len(held) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], ["conv_id", "turn", "role", "text"])
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], ["conv_id", "turn", "role", "text"])

    return _with_plans(turns, plans).mapInArrow(run, f"conv_id {kind}, turn long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Per conversation the SHA-256 of its repaired turns, each as ``role:text``, joined by line breaks."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        names, digests, running = [], [], sha256()
        for conversation, place, role, text in _repaired(batches):
            if place is not None:
                running.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
                continue
            names.append(conversation)
            digests.append(running.hexdigest())
            running = sha256()
            if len(names) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(digests)], ["conv_id", "repaired_sha256"])
                names, digests = [], []
        if names:
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(digests)], ["conv_id", "repaired_sha256"])

    return _with_plans(turns, plans).mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")
