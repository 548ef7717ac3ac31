"""Mends the turns of conversations: an optional system turn, then user and assistant in turn, none of them faulty.

Each turn is kept, deleted or given another role, and empty turns are inserted where one is missing. The cheapest edits
are found from the end of a conversation; what is then left is a graph of optimal arcs, each an edit between two nodes.
Of its paths, the one whose edits spell the least word is taken: arcs are ranked by the first letter of the word that
follows, then by two, four and so on, and their pointers are doubled with each round.

Conversations are cut into blocks of at most BLOCK turns, so that a task needs little memory for one of any length. A
block passes on what leaving it in each state costs, and which state it is left in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.ordering import in_order
from touchline.llm.storage import NO_ID, stored, with_null_ids, without_null_ids

BLOCK = 1024
CELLS = 1 << 18  # turns, padding included, that are handled side by side

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; keeping a turn costs nothing, keeping it truncated does
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)  # the edits in the order of their letters, after the end of a word
ROLES = ["", "system", "user", "assistant"]
# States are the role before, 0 being none. The role that follows each:
FOLLOWS = np.array([2, 2, 3, 2])
# What it costs to end in each state, and the edits that it takes: an assistant's turn is always the last.
AT_END, END_EDITS = np.array([0, 6, 3, 0]), ["", "II", "I", ""]
FAULTS = ["blank", "duplicate", "truncated"]
NEVER = 1 << 40

BLANK = r"\x20\x09-\x0D"


def _padded(blocks: list[np.ndarray]) -> np.ndarray:
    """Blocks as rows that all end in the last column; -1 stands before them."""
    codes = np.full((len(blocks), max(map(len, blocks))), -1)
    for row, block in zip(codes, blocks):
        row[len(row) - len(block) :] = block
    return codes


def _choices(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Cost of deleting, keeping and reroling turns of ``codes``, by state, given the costs ``after`` them."""
    role, fault = codes % 4, codes // 4
    extra = np.where((fault == 1) | (fault == 2), NEVER, np.where(fault == 3, TRUNCATED, 0))[:, None]
    fits = (role[:, None] == FOLLOWS) | ((role[:, None] == 1) & (np.arange(4) == 0))
    kept = np.where(fits, np.take_along_axis(after, role[:, None], 1), NEVER)
    return np.minimum(np.stack([after + DELETE, kept + extra, after[:, FOLLOWS] + REROLE + extra]), NEVER)


def costs_to_end(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost from each turn and state to the end, where ``ends`` has the cost of each state."""
    costs = np.empty((len(codes), codes.shape[1] + 1, 4), np.int64)
    costs[:, -1] = ends
    for k in range(codes.shape[1] - 1, -1, -1):
        best = _choices(codes[:, k], costs[:, k + 1]).min(0)
        for _ in range(3):
            best = np.minimum(best, best[:, FOLLOWS] + INSERT)
        costs[:, k] = np.where(codes[:, k, None] < 0, costs[:, k + 1], best)
    return costs


def _optimal_arcs(codes: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tail, head and letter of every edit that a cheapest repair may take."""
    width = codes.shape[1] + 1
    row, column = np.nonzero(codes >= 0)
    code, here, after = codes[row, column], costs[row, column], costs[row, column + 1]
    node = (row * width + column)[:, None] * 4
    states = np.arange(4)
    deleted, kept, reroled = _choices(code, after)
    heads = [node + 4 + states, node + FOLLOWS, np.broadcast_to(node + 4 + code[:, None] % 4, here.shape), node + 4 + FOLLOWS]
    prices = [deleted, here[:, FOLLOWS] + INSERT, kept, reroled]
    tails, found, letters = [], [], []
    for letter, (head, price) in enumerate(zip(heads, prices), 1):
        optimal = (price == here) & (here < NEVER)
        tails.append((node + states)[optimal])
        found.append(head[optimal])
        letters.append(np.full(optimal.sum(), letter))
    return np.concatenate(tails), np.concatenate(found), np.concatenate(letters)


def least_audits(codes: np.ndarray, costs: np.ndarray) -> tuple[list[str], np.ndarray]:
    """For each block and each state before it: the least word of cheapest edits, and the state that it ends in."""
    tail, head, letter = _optimal_arcs(codes, costs)
    end = len(tail)  # one more arc, which follows the last of each path and itself
    tail, head, letter = np.append(tail, np.iinfo(np.int64).max), np.append(head, -1), np.append(letter, 0)

    def least(nodes: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The arc of least rank among those that leave each node; after the last node, the end."""
        order = np.lexsort((rank, tail))
        first = order[np.searchsorted(tail[order], nodes)]
        return np.where(tail[first] == nodes, first, end)

    # The arcs that leave a node differ in their letter, so already the first ranks tell which one comes next.
    rank, pointer = letter, least(head, letter)
    pointer[end] = end
    pointers = [pointer]
    while (pointer != end).any():
        rank = np.unique(rank * (end + 2) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)

    width = codes.shape[1] + 1
    begin = (np.arange(len(codes)) * width + (codes < 0).sum(1))[:, None] * 4 + np.arange(4)
    path = least(begin.ravel(), rank)[:, None]
    for pointer in pointers:
        path = np.concatenate([path, pointer[path]], 1)
    words = LETTERS[letter[path]]
    last = path[np.arange(len(path)), (path < end).sum(1) - 1]
    return [w.tobytes().rstrip(b"\0").decode() for w in words], head[last].reshape(-1, 4) % 4


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Blocks of similar length, few enough to be handled side by side, with their padded codes."""
    for batch in batches:
        batch = batch.iloc[np.argsort(batch["codes"].map(len).to_numpy(), kind="stable")]
        first = 0
        while first < len(batch):
            upto = first + 1
            while upto < len(batch) and (upto + 1 - first) * len(batch["codes"].iloc[upto]) <= CELLS:
                upto += 1
            some = batch.iloc[first:upto].reset_index(drop=True)
            yield some, _padded([np.asarray(x) for x in some["codes"]])
            first = upto


def _crossings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each block, the cost of every way to enter and leave it."""
    for batch, codes in _batches(batches):
        leave = np.where(np.eye(4, dtype=bool), 0, NEVER)
        costs = [costs_to_end(codes, np.tile(x, (len(codes), 1)))[:, 0] for x in leave]
        crossing = np.minimum(np.stack(costs, 2), NEVER).reshape(-1, 16)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "block": batch["block"], "crossing": list(crossing)})


def _ends(blocks: pd.DataFrame) -> pd.DataFrame:
    """For each block of a conversation, what is still to be paid after leaving it in each state."""
    blocks, cost, ends = blocks.sort_values("block", ascending=False), AT_END, []
    for crossing in blocks["crossing"]:
        ends.append(cost)
        cost = (np.reshape(crossing, (4, 4)) + cost).min(1)
    return pd.DataFrame({"conv_id": blocks["conv_id"], "block": blocks["block"], "ends": ends})


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each block and each state before it: edits, the state after it, and the cost to the conversation's end."""
    for batch, codes in _batches(batches):
        ends = np.stack([AT_END if x is None else np.asarray(x) for x in batch["ends"]])
        costs = costs_to_end(codes, ends)
        words, left = least_audits(codes, costs)
        audits = [words[k : k + 4] for k in range(0, len(words), 4)]
        yield batch[["conv_id", "block", "blocks", "start", "codes"]].assign(audits=audits, left=list(left), costs=list(costs[:, 0]))


def _entries(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state before each block of a conversation, and whether it is the last."""
    blocks, state, entries = blocks.sort_values("block"), 0, []
    for left in blocks["left"]:
        entries.append(state)
        state = int(left[state])
    last = [False] * (len(blocks) - 1) + [True]
    return pd.DataFrame({"conv_id": blocks["conv_id"], "block": blocks["block"], "entry": entries, "last": last})


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per edit: the turn that it applies to, if any, and the role that it gives, if any."""
    names = ["conv_id", "block", "place", "edit", "at", "new_role"]
    for batch in batches:
        found = []
        for conv_id, block, start, codes, audit, state in zip(*(batch[c] for c in ("conv_id", "block", "start", "codes", "audit", "entry"))):
            at = start
            for place, edit in enumerate(audit):
                role = None
                if edit in "IR":
                    state = FOLLOWS[state]
                    role = ROLES[state]
                elif edit == "K":
                    state = codes[at - start] % 4
                found.append((conv_id, block, place, edit, -1 if edit == "I" else at, role))
                at += edit != "I"
        yield pd.DataFrame(found, columns=names)


@dataclass
class Repair:
    """``edits``: one row per edit, in order of ``block`` and ``place``, with the ``role`` and ``text`` that result.

    ``summary``: one row per conversation with its faults, the cost of the edits and their letters (``audit``).
    """

    edits: DataFrame
    summary: DataFrame


def find_faults(turns: DataFrame) -> DataFrame:
    """Turns in order (``at``), each with its first fault: blank, duplicate of an earlier one, truncated, or none.

    A text is truncated when its last character that is not blank does not end a sentence. Turns are ordered by
    number, those without one first, then by role and text.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    named = turns.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    deal = ["conv_id", "turn", "role", F.substring("text", 1, 32)]
    rows = in_order(named, deal, ["conv_id", "turn", "role", "text"], "turns")
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("first_at"))
    ending = F.regexp_extract("text", f"([^{BLANK}])[{BLANK}]*\\z", 1)
    fault = F.when(ending == "", "blank").when(F.col("first_at").isNull(), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    return rows.join(first.select("first_at"), F.col("at") == F.col("first_at"), "left").withColumn("fault", fault).drop("first_at")


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair conversations given as turns: conv_id, turn (a number), role and text. Other columns are ignored.

    Blank and duplicate turns are always deleted. A missing role is no known role, and a missing text is blank.
    Roles are told by their first letter. A missing conv_id is a conversation of its own.
    """
    found = find_faults(turns)
    faulty = F.coalesce(*[F.when(F.col("fault") == name, k) for k, name in enumerate(FAULTS, 1)], F.lit(0))
    code = F.instr(F.lit("sua"), F.substring("role", 1, 1)) * F.when(F.col("role") == "", 0).otherwise(1) + 4 * faulty
    marked = stored(found.select("conv_id", "at", "turn", code.alias("code")), "turn-codes")

    blocks = marked.groupBy("conv_id", F.expr(f"at div {BLOCK}").alias("block")).agg(F.min("at").alias("start"), F.sort_array(F.collect_list(F.struct("at", "code"))).alias("codes"))
    blocks = blocks.withColumn("codes", F.col("codes.code")).withColumn("blocks", F.count("*").over(Window.partitionBy("conv_id")))
    blocks = stored(blocks, "turn-blocks")
    several = blocks.filter("blocks > 1").select("conv_id", "block", "codes")
    crossings = several.mapInPandas(_crossings, "conv_id long, block long, crossing array<long>")
    ends = crossings.groupBy("conv_id").applyInPandas(_ends, "conv_id long, block long, ends array<long>")
    schema = "conv_id long, block long, blocks long, start long, codes array<int>, audits array<string>, left array<long>, costs array<long>"
    audits = stored(blocks.join(ends, ["conv_id", "block"], "left").mapInPandas(_audits, schema), "turn-audits")
    entries = audits.filter("blocks > 1").select("conv_id", "block", "left").groupBy("conv_id").applyInPandas(_entries, "conv_id long, block long, entry int, last boolean")
    entry = F.coalesce("entry", F.lit(0))
    closing = F.when(F.coalesce("last", F.lit(True)), F.element_at(F.array(*map(F.lit, END_EDITS)), F.element_at("left", entry + 1).cast("int") + 1)).otherwise("")
    chosen = audits.join(entries, ["conv_id", "block"], "left").select(
        "conv_id", "block", "start", "codes", entry.alias("entry"), F.concat(F.element_at("audits", entry + 1), closing).alias("audit"), F.element_at("costs", entry + 1).alias("cost")
    )
    chosen = stored(chosen, "turn-edits")
    edits = chosen.mapInPandas(_edits, "conv_id long, block long, place int, edit string, at long, new_role string")
    return Repair(with_null_ids(_with_texts(edits, found)), with_null_ids(_summary(marked, chosen)))


def _with_texts(edits: DataFrame, found: DataFrame) -> DataFrame:
    texts = found.select(F.col("at").alias("_at"), "turn", "role", "text", "fault")
    return edits.join(texts, F.col("at") == F.col("_at"), "left").select(
        "conv_id", "block", "place", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault"
    )


def _summary(marked: DataFrame, chosen: DataFrame) -> DataFrame:
    """Counts of each conversation. Neighbours are found by equality, as their ``at`` differ by one."""
    before = marked.select(F.col("conv_id").alias("_conv"), (F.col("at") + 1).alias("_at"), (F.col("code") % 4).alias("_role"))
    follows = F.concat((F.col("_role")).cast("string"), (F.col("code") % 4).cast("string"))
    illegal = F.count_if(F.col("_role").isNotNull() & ~follows.isin("12", "23", "32"))
    span = F.max("turn") - F.min("turn") + 1
    counts = marked.join(before, F.expr("conv_id = _conv and at = _at"), "left").groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("span"),
        *[F.count_if(F.expr(f"code div 4 = {k}")).alias(name) for k, name in enumerate(FAULTS, 1)],
        illegal.alias("illegal"),
    )
    numbers = marked.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(F.count("turn").alias("numbers"))
    words = chosen.groupBy("conv_id").agg(
        F.min_by("cost", "block").alias("cost"), F.sort_array(F.collect_list(F.struct("block", "audit"))).alias("audits")
    )
    return counts.join(numbers, "conv_id").join(words, "conv_id").select(
        "conv_id", (F.col("span") - F.col("numbers")).alias("gaps"), *FAULTS, "illegal", "cost", F.array_join("audits.audit", "").alias("audit")
    )


def conversation_digests(turns: DataFrame, order: list[str]) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text``, joined by line breaks, in ``order``.

    A digest can't be put together from parts, so one task reads a conversation from end to end. It keeps none of it.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"], batch["line"]):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if digest is not None:
            yield pd.DataFrame({"conv_id": [current], "sha256": [digest.hexdigest()]})

    lines = without_null_ids(turns.select("conv_id", *order, F.concat("role", F.lit(":"), "text").alias("line")))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "line")
    return with_null_ids(lines.mapInPandas(digests, "conv_id long, sha256 string"))
