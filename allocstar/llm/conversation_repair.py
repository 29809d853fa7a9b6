"""Repair the turn order of conversations with the fewest edits.

A training conversation is an optional system turn and then pairs of user and assistant
turns, none of them blank, repeated or cut off. A turn can be kept, given another role,
deleted, or inserted without text. What the cheapest edits of a turn are depends only on
the roles and faults of the turns from there on. So each conversation becomes a string of
signs, and equal ends of all these strings share their nodes in one acyclic word graph:
each node is solved once, backwards from the end, for every state of the grammar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allocstar.llm.common import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Cost of leaving a turn that is cut off.
CUT_OFF = 3
SPACE = " \t\n\x0b\f\r"

#: The role initials that may follow each state: the start, or the initial of the turn before.
GRAMMAR = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = list(GRAMMAR)
#: Edits that complete a conversation which ends in each state.
ENDING = {"": "", "s": INSERT * 2, "u": INSERT, "a": ""}
#: Signs of turns that have to go, and of turns whose role the grammar doesn't know.
LOST, OTHER = "d", "x"


class Node(NamedTuple):
    """What a rest of turns costs from each grammar state: the edits of its first turn and the state after it."""

    costs: tuple[int, ...]  # above the cheapest state's
    rise: int  # of the cheapest state's cost over the next node's
    edits: tuple[str, ...]
    states: tuple[int, ...]


END = Node(tuple(COST[INSERT] * len(ENDING[s]) for s in STATES), 0, tuple(ENDING.values()), ())


def given_role(state: str) -> str:
    """The initial of a turn that is inserted or gets another role after a state."""
    return "a" if state == "u" else "u"


@cache
def _choices(sign: str) -> list[list[tuple[int, str, int]]]:
    """For each grammar state, all ways past a turn: cost, edits and the state after it."""
    found = []
    for state in STATES:
        ways, spent, edits = [], 0, ""
        for _ in range(3):  # a third insertion would only come back to the state after the first one
            ways.append((spent + COST[DELETE], edits + DELETE, STATES.index(state)))
            if sign != LOST:
                left = spent + (CUT_OFF if sign.isupper() else 0)
                ways.append((left + COST[REROLE], edits + REROLE, STATES.index(given_role(state))))
                if sign.lower() in GRAMMAR[state]:
                    ways.append((left + COST[KEEP], edits + KEEP, STATES.index(sign.lower())))
            state, spent, edits = given_role(state), spent + COST[INSERT], edits + INSERT
        found.append(ways)
    return found


@cache
def node_before(sign: str, costs: tuple[int, ...]) -> Node:
    """The node of a turn and the rest after it, which costs so much from each state.

    Of equally cheap edits, the first in ASCII order count. Two ways past a turn never
    begin alike, so the turn's own edits decide that.
    """
    best = [min((cost + costs[after], edits, after) for cost, edits, after in ways) for ways in _choices(sign)]
    least = min(best)[0]
    return Node(tuple(c - least for c, _, _ in best), least, tuple(e for _, e, _ in best), tuple(s for _, _, s in best))


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each string of signs; strings come sorted by their reversed signs.

    The nodes of the last string lie on a stack, its end at the bottom. The next string
    keeps those of the common end and adds its own.
    """
    path, cost, before = [END], [0], ""
    for signature in signatures:
        backwards = signature[::-1]
        shared = len(commonprefix([before, backwards]))
        del path[shared + 1:], cost[shared + 1:]
        for sign in backwards[shared:]:
            node = node_before(sign, path[-1].costs)
            path.append(node)
            cost.append(cost[-1] + node.rise)
        state, edits = 0, []
        for node in path[:0:-1]:
            edits.append(node.edits[state])
            state = node.states[state]
        edits.append(END.edits[state])
        yield cost[-1] + path[-1].costs[0], "".join(edits) if signature else ""
        before = backwards


def _turns(df: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns under fixed names. ``conv`` is text; ``named`` tells a null id from an empty one."""
    space = F.lit(" ")
    return df.select(F.col(conv_col).isNotNull().alias("named"), F.coalesce(F.col(conv_col).cast("string"), F.lit("")).alias("conv"),
                     F.col(turn_col).alias("turn"), F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"))


CONV = ["named", "conv"]
ORDER = ["turn", "role", "digest"]


def conversation_faults(turns: DataFrame) -> DataFrame:
    """Faults and signature of each conversation. Texts stay where they are: only digests are shuffled.

    Every turn counts with its first fault: blank, duplicate (role and text as in an
    earlier turn) or truncated (doesn't end in ``.``, ``!`` or ``?``).
    """
    written = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    seen = turns.select(*CONV, "turn", "role", F.unhex(F.md5("text")).alias("digest"), (written == "").alias("blank"),
                        (~F.right(written, F.lit(1)).isin(".", "!", "?")).alias("open")).repartition(*CONV)
    earlier = F.row_number().over(Window.partitionBy(*CONV, "role", "digest").orderBy("turn")) > 1
    in_order = Window.partitionBy(*CONV).orderBy(*ORDER)
    previous = seen.withColumn("duplicate", ~F.col("blank") & earlier).select(
        "*", initial.alias("initial"), F.lag("turn").over(in_order).alias("last_turn"), F.lag(initial).over(in_order).alias("last_initial"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(OTHER)
    truncated = F.col("open") & ~F.col("blank") & ~F.col("duplicate")
    counts = {"gaps": F.greatest(F.col("turn") - F.col("last_turn") - 1, F.lit(0)), "blank": F.col("blank"), "duplicate": F.col("duplicate"),
              "truncated": truncated, "illegal": ~F.concat("last_initial", "initial").isin("su", "ua", "au")}
    signed = previous.select(
        *CONV, *ORDER, F.when(F.col("blank") | F.col("duplicate"), LOST).when(truncated, F.upper(known)).otherwise(known).alias("sign"),
        *[F.coalesce(c.cast("long"), F.lit(0)).alias(name) for name, c in counts.items()]).sortWithinPartitions(*CONV, *ORDER).drop(*ORDER)

    numbers = list(counts)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_, signs, total = None, [], 0  # of the conversation that may go on in the next batch
        row = lambda: [*open_, "".join(signs), *total]
        for batch in batches:
            starts = _starts(batch)
            text, sums, done = "".join(batch["sign"]), np.add.reduceat(batch[numbers].to_numpy(), starts, axis=0), []
            for a, b, named, conv, part in zip(starts, [*starts[1:], len(batch)], batch["named"].to_numpy()[starts], batch["conv"].to_numpy()[starts], sums):
                if (named, conv) != open_:
                    if open_:
                        done.append(row())
                    open_, signs, total = (named, conv), [], 0
                signs.append(text[a:b])
                total = total + part
            yield pd.DataFrame(done, columns=[*CONV, "signature", *numbers])
        if open_:
            yield pd.DataFrame([row()], columns=[*CONV, "signature", *numbers])

    return signed.mapInPandas(summed, f"named boolean, conv string, signature string, {', '.join(f'{c} long' for c in numbers)}")


def _starts(batch: pd.DataFrame) -> np.ndarray:
    """Where the conversations of a sorted batch begin."""
    if not len(batch):
        return np.empty(0, dtype=np.int64)
    named, conv = batch["named"].to_numpy(), batch["conv"].to_numpy()
    return np.flatnonzero(np.r_[True, (conv[1:] != conv[:-1]) | (named[1:] != named[:-1])])


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Add ``cost`` and ``audit`` (the initials of the edits in order) to each conversation.

    Each different signature is solved once. Signatures are dealt out by their reversed
    signs, so those with a common end lie in one partition, next to each other.
    """

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(cheapest_edits(batch["signature"]), columns=["cost", "audit"]).assign(signature=batch["signature"])

    backwards = F.reverse("signature")
    plans = (faults.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
             .mapInPandas(solved, "cost long, audit string, signature string"))
    return faults.join(plans, "signature").drop("signature")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns, each with its edit, in order within each partition.

    A conversation streams through one task and is never held as a whole.
    """
    none = F.lit(None)
    rows = turns.select(*CONV, F.lit(1).alias("part"), "turn", "role", F.md5("text").alias("digest"), "text")
    heads = plans.select(*CONV, F.lit(0).alias("part"), none.cast(turns.schema["turn"].dataType).alias("turn"), none.cast("string").alias("role"),
                         none.cast("string").alias("digest"), F.col("audit").alias("text"))
    dealt = heads.unionByName(rows).repartition(*CONV).sortWithinPartitions(*CONV, "part", *ORDER).drop("digest")
    names = {"u": "user", "a": "assistant"}

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, state, place, key = "", 0, "", 0, ()
        out = []

        def put(edit: str, turn: int | None, role: str, text: str) -> None:
            nonlocal state, place
            out.append((*key, place, edit, turn, role, text))
            state, place = role[0], place + 1

        def insertions() -> None:
            nonlocal at
            while audit[at:at + 1] == INSERT:
                put(INSERT, None, names[given_role(state)], "")
                at += 1

        for batch in batches:
            turn_numbers = batch["turn"].astype(object).where(batch["turn"].notna(), None)
            for named, conv, part, turn, role, text in zip(batch["named"], batch["conv"], batch["part"], turn_numbers, batch["role"], batch["text"]):
                if not part:
                    insertions()  # that end the conversation before
                    audit, at, state, place, key = text, 0, "", 0, (named, conv)
                    continue
                insertions()
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    put(edit, turn, role if edit == KEEP else names[given_role(state)], text)
            yield pd.DataFrame(out, columns=columns)
            out.clear()
        insertions()
        yield pd.DataFrame(out, columns=columns)

    columns = [*CONV, "place", "edit", "turn", "role", "text"]
    kind = turns.schema["turn"].dataType.simpleString()
    return dealt.mapInPandas(repaired, f"named boolean, conv string, place long, edit string, turn {kind}, role string, text string")


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, running = None, None
        for batch in batches:
            done = []
            for named, conv, role, text in zip(batch["named"], batch["conv"], batch["role"], batch["text"]):
                line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                if (named, conv) == key:
                    running.update(b"\n" + line)
                    continue
                if key:
                    done.append((*key, running.hexdigest()))
                key, running = (named, conv), hashlib.sha256(line)
            yield pd.DataFrame(done, columns=[*CONV, "sha256"])
        if key:
            yield pd.DataFrame([(*key, running.hexdigest())], columns=[*CONV, "sha256"])

    return repaired.select(*CONV, "role", "text").mapInPandas(hashed, "named boolean, conv string, sha256 string")


def _id(df: DataFrame, conv_col: str) -> Column:
    return F.when(F.col("named"), F.col("conv").cast(df.schema[conv_col].dataType)).alias(conv_col)


def repair_conversations(df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Turns of all conversations after the cheapest repair.

    Returns the conversation's id, ``place`` (from 0), ``edit`` (K kept, R given another role,
    I inserted), ``turn`` (null if inserted), ``role`` and ``text``. Turns go by number, null
    numbers first, then by role and a digest of the text. Null roles and texts count as one
    space. A role that begins with none of s, u and a can't be kept. Conversations without a
    usable turn have no rows; those with a null id are one conversation.
    """
    turns = _turns(df, conv_col, turn_col, role_col, text_col)
    repaired = apply_repairs(turns, plan_repairs(conversation_faults(turns)))
    return repaired.select(_id(df, conv_col), "place", "edit", "turn", "role", "text")


def repair_report(df: DataFrame, conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """Faults, cost, edits and a digest of the repaired turns for each id of ``conversations``.

    Ids without any turn have zeros, no edits and the digest of an empty text.
    """
    turns = _turns(df, conv_col, turn_col, role_col, text_col)
    plans = stored(plan_repairs(conversation_faults(turns)), "repair_plans")
    digests = _digests(apply_repairs(turns, plans))
    ids = conversations.select(F.col(conv_col).isNotNull().alias("named"), F.coalesce(F.col(conv_col).cast("string"), F.lit("")).alias("conv")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(plans, CONV, "left").join(digests, CONV, "left").select(
        _id(df, conv_col), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
