"""Conversations with damaged structure, repaired by the cheapest edits.

A sound conversation may start with a system turn and then alternates between user
and assistant, ending with the assistant. The cheapest edits follow from backward
costs: what it takes, from each turn on, to finish soundly. They depend on the
costs of the turn after it, so a long conversation would be one long chain.

Turns are therefore dealt out in sorted ranges, and the part of a conversation in
a range is a chunk. All chunks start at once from the costs of a conversation's
end, though most lie before other chunks. Then each chunk is given the costs found
at the start of the next one and is run again, until these differ from the ones it
had by a constant only, which changes no choice. After a few turns costs hardly
depend on what they started from, so that takes few passes. The edits are then read
off from front to back, taking the first letter wherever several are cheapest.

Only costs and one byte for each turn take part in this. Texts are read once, in
order, to digest the repaired conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.llm.words import SPACES, checkpointed

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: Faults of a turn; only blank and repeated turns must go.
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
_INITIALS = "sua"
#: What has been kept so far ends with: nothing, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: A user turn follows on all but a user turn, which an assistant turn follows.
_NEXT = (USER, USER, ASSISTANT, USER)

Costs = tuple[int, ...]


def _with_inserts(costs: list[float]) -> Costs:
    """The least costs when missing turns may be inserted first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(int(c) for c in costs)


#: Costs from each state at the end of a conversation.
END = _with_inserts([0, float("inf"), float("inf"), 0])


def _options(state: int, code: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn: letter, cost, new state. The code of a turn
    is its fault times four, plus the place of its role's initial in "sua"."""
    fault, initial = divmod(code, 4)
    found = [("D", DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT_OFF else 0
        if initial == 0 and state == NOTHING or initial < 3 and initial + 1 == _NEXT[state]:
            found.append(("K", extra, initial + 1))
        found.append(("R", REROLE + extra, _NEXT[state]))
    return found


@lru_cache(maxsize=None)
def _before(costs: Costs, code: int) -> Costs:
    """Costs before a turn from those after it, less the smallest one. Few costs
    can occur, so nearly all turns are looked up."""
    found = _with_inserts([min(cost + costs[new] for _, cost, new in _options(state, code))
                           for state in range(4)])
    return tuple(c - min(found) for c in found)


@lru_cache(maxsize=None)
def _edit(state: int, costs: Costs, code: int) -> tuple[str, int, int]:
    """The first of the cheapest edits of a turn, with inserts before it: letters,
    cost, new state. ``costs`` are those after the turn."""
    letters, spent = "", 0
    plain = [min(cost + costs[new] for _, cost, new in _options(s, code)) for s in range(4)]
    least = _with_inserts(plain)
    while True:
        best = {letter: (cost, new) for letter, cost, new in _options(state, code)
                if cost + costs[new] == least[state]}
        if "D" not in best and INSERT + least[_NEXT[state]] == least[state]:
            letters, spent, state = letters + "I", spent + INSERT, _NEXT[state]
            continue
        letter = min(best)
        return letters + letter, spent + best[letter][0], best[letter][1]


def first_costs(codes: bytes, after: Costs) -> Costs:
    """Costs before the first turn of a chunk, up to a constant."""
    for code in reversed(codes):
        after = _before(after, code)
    return after


def trace(codes: bytes, after: Costs, state: int, last: bool) -> tuple[str, int, int]:
    """The least of the cheapest edits of a chunk: letters, cost and state after it."""
    costs = [after]
    for code in reversed(codes):
        costs.append(_before(costs[-1], code))
    letters, spent = [], 0
    for code, known in zip(codes, reversed(costs[:-1])):
        edit, cost, state = _edit(state, known, code)
        letters.append(edit)
        spent += cost
    while last and state not in (NOTHING, ASSISTANT):
        letters.append("I")
        spent, state = spent + INSERT, _NEXT[state]
    return "".join(letters), spent, state


def _chunks(turns: DataFrame) -> DataFrame:
    """``shard, conv_id, codes``: the turns of each conversation in each range.

    Copies of a turn under one number are one row with a count. A marker stands
    before the first turn of each role and text, in the same range as both have the
    same key; turns without one are repeated.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    rows = turns.groupBy("conv_id", "turn", "role", "digest", "code").agg(F.count(F.lit(1)).alias("n"))
    first = (rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("at"))
             .select("conv_id", "at.turn", "role", "digest", F.lit(-1).alias("code"), F.lit(0).cast("long").alias("n")))
    ranges = rows.unionByName(first).repartitionByRange(*order).sortWithinPartitions(*order, "code")

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        shard, conversation, codes, marked = TaskContext.get().partitionId(), None, bytearray(), False

        def chunk() -> list[tuple]:
            return [(shard, conversation, bytes(codes))] if codes else []

        for batch in batches:
            done = []
            for conv_id, code, n in zip(batch["conv_id"].tolist(), batch["code"].tolist(), batch["n"].tolist()):
                if conv_id != conversation:
                    done += chunk()
                    conversation, codes = conv_id, bytearray()
                if code >= 0:
                    again = code if code // 4 == BLANK else DUPLICATE * 4 + code % 4
                    codes.append(code if marked else again)
                    codes += bytes([again]) * (n - 1)
                marked = code < 0
            yield pd.DataFrame(done, columns=["shard", "conv_id", "codes"])
        yield pd.DataFrame(chunk(), columns=["shard", "conv_id", "codes"])

    return ranges.select("conv_id", "code", "n").mapInPandas(collect, "shard int, conv_id long, codes binary")


def _per_chunk(chunks: DataFrame, work: Callable[[tuple[int, int], bytes], list], fields: str) -> DataFrame:
    """``work`` on the key and codes of every chunk; it returns None to leave one out."""
    names = ["conv_id", "shard"] + [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = list(zip(batch["conv_id"].tolist(), batch["shard"].tolist()))
            found = [(key, work(key, bytes(codes))) for key, codes in zip(keys, batch["codes"])]
            yield pd.DataFrame([[*key, *values] for key, values in found if values is not None], columns=names)

    return chunks.mapInPandas(run, f"conv_id long, shard int, {fields}")


def _converged(chunks: DataFrame) -> tuple[dict[tuple[int, int], tuple[Costs, int, bool]], int]:
    """For each chunk of a conversation that spans ranges: the costs after it, the
    state before it and whether it is the last; and how many passes that took.

    A range has at most two such chunks, its first and its last, so what reaches
    the driver grows with the number of ranges only.
    """
    spans = chunks.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("conv_id")
    parts = checkpointed(chunks.join(F.broadcast(spans), "conv_id"))
    keys = sorted((r.conv_id, r.shard) for r in parts.select("conv_id", "shard").collect())
    if not keys:
        return {}, 0
    following = {a: b for a, b in zip(keys, keys[1:]) if a[0] == b[0]}
    after, before, passes, wrong = dict.fromkeys(keys, END), {}, 0, set(keys)
    while wrong:
        given = {key: after[key] for key in wrong}

        def start(key: tuple[int, int], codes: bytes) -> list | None:
            return [list(first_costs(codes, given[key]))] if key in given else None

        for r in _per_chunk(parts, start, "costs array<int>").collect():
            before[r.conv_id, r.shard] = tuple(r.costs)
        passes += 1
        wrong = {key for key, other in following.items() if _differ(after[key], before[other])}
        after |= {key: before[following[key]] for key in wrong}

    leads = {(r.conv_id, r.shard): r.states for r in _per_chunk(parts, lambda key, codes: [
        [trace(codes, after[key], state, False)[2] for state in range(4)]], "states array<int>").collect()}
    found, state = {}, NOTHING
    for key in keys:
        found[key] = (after[key], state, key not in following)
        state = leads[key][state] if key in following else NOTHING
    return found, passes


def _differ(one: Costs, other: Costs) -> bool:
    """Whether costs differ by more than a constant."""
    return len({a - b for a, b in zip(one, other)}) > 1


class _Repaired:
    """A conversation whose turns are read in order, with what is known of it."""

    def __init__(self, conv_id: int):
        self.conv_id, self.audit, self.counts, self.at, self.state = conv_id, [], [0, 0, 0, 0], 0, NOTHING
        self.gaps, self.turn, self.illegal, self.initial = 0, None, 0, None
        self.digest, self.started = hashlib.sha256(), False

    def piece(self, audit: str, counts: list[int]) -> None:
        self.audit.append(audit)
        self.counts = [a + b for a, b in zip(self.counts, counts)]

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.started else ''}{role}:{text}".encode())
        self.started = True

    def inserted(self) -> None:
        while self.at < len(self.edits) and self.edits[self.at] == "I":
            self.state = _NEXT[self.state]
            self.write("user" if self.state == USER else "assistant", "")
            self.at += 1

    @property
    def edits(self) -> str:
        if len(self.audit) > 1:
            self.audit = ["".join(self.audit)]
        return self.audit[0] if self.audit else ""

    def read(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            if self.turn is not None and turn > self.turn:
                self.gaps += turn - self.turn - 1
            self.turn = turn
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.inserted()
        letter, self.at = self.edits[self.at], self.at + 1
        if letter == "K":
            self.state = _INITIALS.index(initial) + 1
            self.write(role, text)
        elif letter == "R":
            self.state = _NEXT[self.state]
            self.write("user" if self.state == USER else "assistant", text)

    def row(self) -> tuple:
        self.inserted()
        return (self.conv_id, self.gaps, *self.counts[:3], self.illegal, self.counts[3], self.edits,
                self.digest.hexdigest())


_OUT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string")


def _read_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, one = [c.split()[0] for c in _OUT.split(", ")], None
    for batch in batches:
        done = []
        turns = batch["turn"].astype(object).where(batch["turn"].notna(), None)
        for conv_id, shard, turn, role, text, audit, counts in zip(
                batch["conv_id"].tolist(), batch["shard"].tolist(), turns, batch["role"], batch["text"],
                batch["audit"], batch["counts"]):
            if one is None or conv_id != one.conv_id:
                if one is not None:
                    done.append(one.row())
                one = _Repaired(conv_id)
            if text is not None:
                one.read(None if turn is None else int(turn), role, text)
            elif audit is not None:
                one.piece(audit, list(counts))
        yield pd.DataFrame(done, columns=names)
    yield pd.DataFrame([one.row()] if one is not None else [], columns=names)


def _code(role: Column, text: Column) -> Column:
    last = F.right(F.btrim(text, F.lit(SPACES)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    place = F.instr(F.lit(_INITIALS), F.left(role, F.lit(1)))
    return (fault * 4 + F.when((role == "") | (place == 0), 3).otherwise(place - 1)).cast("int")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The cheapest edits that give each conversation a sound structure.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name more
    ``conv_id``, those without any turn. Roles count by their first letter. A turn is
    blank if it has no word, else a duplicate if an earlier one has the same role
    and text, else truncated if its last character isn't one of ``.!?``.

    Turns can be kept (K, free), given the role that is due (R, 1) or deleted (D, 2);
    blank and duplicate ones must go, and a truncated one that stays costs 5 more. An
    empty turn can be inserted anywhere (I, 5). Returns

    * ``gaps``: numbers missing between the lowest and highest turn;
    * ``blank, duplicate, truncated``: how many turns have each fault, and
      ``illegal``: how many neighbours don't follow on each other;
    * ``cost, audit``: of the cheapest edits, and their letters in order, the first in
      the alphabet where several are cheapest;
    * ``repaired_sha256``: SHA-256 of the repaired turns as lines ``role:text``.

    Turns are ordered by number, nulls first, and then by role and text digest. Null roles
    and texts are empty. Other columns are ignored. Conversations without turns have
    zeros and no edits; an empty table gives no rows. The letters of one
    conversation must fit a value of a row; its texts are only streamed.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(text.cast("binary"))).alias("digest"))
    chunks = checkpointed(_chunks(rows.select("conv_id", "turn", "role", "digest", _code(
        F.col("role"), F.col("text")).alias("code"))))
    spans, _ = _converged(chunks)

    def edits(key: tuple[int, int], codes: bytes) -> list:
        audit, cost, _ = trace(codes, *spans.get(key, (END, NOTHING, True)))
        faults = [code // 4 for code in codes]
        return [audit, [faults.count(BLANK), faults.count(DUPLICATE), faults.count(CUT_OFF), cost]]

    nothing = {"turn": "long", "role": "string", "digest": "binary", "text": "string", "shard": "int",
               "audit": "string", "counts": "array<long>"}
    filled = lambda frame: frame.select("conv_id", *[
        F.col(c) if c in frame.columns else F.lit(None).cast(t).alias(c) for c, t in nothing.items()])
    # Edits come first within a conversation, in the order of their ranges.
    both = filled(_per_chunk(chunks, edits, "audit string, counts array<long>")).unionByName(
        filled(rows.withColumn("shard", F.lit(2**31 - 1))))
    if conversations is not None:
        both = both.unionByName(filled(conversations.select("conv_id").withColumn("shard", F.lit(-1))))
    order = ["conv_id", "shard", F.col("turn").asc_nulls_first(), "role", "digest"]
    return both.repartition("conv_id").sortWithinPartitions(*order).drop("digest").mapInPandas(_read_in_order, _OUT)
