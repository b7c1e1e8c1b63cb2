"""Find faults in conversations and repair them with the cheapest edits.

A sound conversation has user and assistant turns in turn, after a system turn or without one. Each one's turns are
aligned with that pattern at every length it can have, as strings are aligned for their edit distance. The costs of
all lengths come from one table, since their patterns end alike. Only a band of it is filled: an alignment further from
the diagonal would need more insertions or deletions than the cost of a repair that is already known.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VISIBLE = r"[^\x20\x09-\x0D]"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: A turn that must go. Others are known by the first letter of their role, in upper case if their text is cut off.
GONE = "x"
FAR = 1 << 40


def known_repair(codes: str) -> int:
    """Cost of one repair: keep a first system turn, give each other turn the role that is due, add a missing last one."""
    cost, due, begun = 0, 0, False
    for code in codes:
        if code == GONE:
            cost += DELETE
            continue
        cost += TRUNCATED * code.isupper()
        if not (code.lower() == "s" and not begun):
            cost += REROLE * (code.lower() != "ua"[due])
            due = 1 - due
        begun = True
    lone_system = begun and not due and sum(c != GONE for c in codes) == 1
    return cost + INSERT * (due + 2 * lone_system)


def align(codes: str) -> tuple[int, str]:
    """Least cost and, of the edits with that cost, the first in alphabetical order.

    Letters: D delete, I insert, K keep, R give another role. Of the table's rows only every so many are held, and the
    rest are filled again on the way back, so memory grows with the band and the root of the number of turns.
    """
    n, known = len(codes), known_repair(codes)
    kept = [c != GONE for c in codes]
    cut = sum(c.isupper() for c in codes)
    spare = known - DELETE * (n - sum(kept)) - TRUNCATED * cut
    below, above = min(spare, (spare + TRUNCATED * cut) // DELETE) + 1, spare // INSERT + 1
    left = np.concatenate([np.cumsum(kept[::-1], dtype=np.int64)[::-1], [0]]) if n else np.zeros(1, np.int64)
    cells = np.arange(below + above + 1)

    def sizes(i: int) -> np.ndarray:
        """Length of the pattern that is left in each cell of row i."""
        return left[i] - below + cells

    def before(i: int, after: np.ndarray) -> np.ndarray:
        """Row i of both tables (pattern without and with a system turn in front) from row i + 1."""
        code, size = codes[i], sizes(i)
        if code == GONE:
            row = after + DELETE
        else:
            row = np.full_like(after, FAR)
            row[:, :-1] = after[:, 1:] + DELETE
            text = TRUNCATED * code.isupper()
            due = np.where(size % 2 == 0, "u", "a")
            row[0] = np.minimum(row[0], np.where(size > 0, after[0] + text + REROLE * (due != code.lower()), FAR))
            if code.lower() == "s":
                row[1] = np.minimum(row[1], np.where((size > 2) & (size % 2 == 1), after[0] + text, FAR))
        row[0, size < 0] = FAR
        row[0] = np.minimum.accumulate(row[0] - INSERT * cells) + INSERT * cells
        row[0, size < 0] = FAR
        return np.minimum(row, FAR)

    step = isqrt(n) + 1
    row = np.stack([np.where(sizes(n) < 0, FAR, INSERT * sizes(n)), np.full(len(cells), FAR)])
    saved = {n: row}
    for i in range(n - 1, -1, -1):
        row = before(i, row)
        if i % step == 0:
            saved[i] = row
    first = sizes(0)
    ends = np.where((first >= 0) & (first % 2 == 0), row[0], FAR), np.where((first > 2) & (first % 2 == 1), row[1], FAR)
    best = int(min(ends[0].min(), ends[1].min()))
    # All lengths of least cost are followed at once, as long as their edits agree with the first in order.
    states = {(t, int(first[c])) for t in (0, 1) for c in np.flatnonzero(ends[t] == best)}
    audit, i, rows = [], 0, {n: saved[n]}

    def cost(i: int, t: int, size: int) -> int:
        cell = size - int(left[i]) + below
        return int(rows[i][t, cell]) if 0 <= cell < len(cells) else FAR

    while True:
        if i < n and i % step == 0:
            stop = min(i + step, n)
            rows = {stop: saved[stop]}
            for j in range(stop - 1, i - 1, -1):
                rows[j] = before(j, rows[j + 1])
        while True:
            if i == n and (0, 0) in states:
                return best, "".join(audit)
            ways = {letter: set() for letter in "DIKR"}
            for t, size in states:
                here = cost(i, t, size)
                if t == 0 and size > 0 and cost(i, 0, size - 1) + INSERT == here:
                    ways["I"].add((0, size - 1))
                if i == n:
                    continue
                if cost(i + 1, t, size) + DELETE == here:
                    ways["D"].add((t, size))
                if codes[i] != GONE and size > 0:
                    due = "s" if t else "ua"[size % 2]
                    price = TRUNCATED * codes[i].isupper() + REROLE * (due != codes[i].lower())
                    if (t == 0 or due == codes[i].lower()) and cost(i + 1, 0, size - 1) + price == here:
                        ways["K" if due == codes[i].lower() else "R"].add((0, size - 1))
            letter = next(x for x in "DIKR" if ways[x])
            audit.append(letter)
            states = ways[letter]
            if letter != "I":
                i += 1
                break


align_short = lru_cache(1 << 16)(align)


def edits(codes: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost and letters of the repair, and for each turn of the result its old place (from 1, new ones 0) and new role."""
    cost, audit = align_short(codes) if len(codes) <= 16 else align(codes)
    size, place, places, roles = len(audit) - audit.count("D"), 0, [], []
    for letter in audit:
        place += letter != "I"
        if letter != "D":
            due = "user" if (size - len(places)) % 2 == 0 else "assistant"
            places.append(0 if letter == "I" else place)
            roles.append(None if letter == "K" else due)
    return cost, audit, places, roles


def repairs(codes: pd.Series) -> pd.DataFrame:
    """The edits of each string of codes."""
    return pd.DataFrame([edits(c) for c in codes], columns=["cost", "audit", "places", "roles"])


def _code(role: Column, cut: Column) -> Column:
    """One letter for a turn that may stay: u, a, s, or o for any other role."""
    first = F.substring(role, 1, 1)
    letter = F.when(first.isin("u", "a", "s"), first).otherwise("o")
    return F.when(cut, F.upper(letter)).otherwise(letter)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that mend it, and the mended turns.

    `turns` has conv_id, turn, role and text; turns are ordered by `turn`, null first, equal ones by role and text. Null
    roles and texts are empty, other columns are ignored, and so are rows without conv_id. An empty table gives no row.

    A turn's first fault counts: blank (nothing visible), duplicate (role and text seen before), truncated (the last
    visible character ends no sentence). Blank and duplicate turns are deleted. Columns: conv_id, gaps (missing turn
    numbers), blank, duplicate, truncated, illegal (neighbours whose roles may not follow each other), cost, audit (a letter
    for each edit: Delete, Insert, Keep, Rerole) and `repaired`, a list of (role, text). Texts don't leave the JVM.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    whole = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    initial = F.substring("role", 1, 1)
    rows = (rows.repartition("conv_id")
            .withColumn("again", F.row_number().over(same) > 1)
            .withColumn("place", F.row_number().over(whole))
            .withColumn("pair", F.concat(F.lag(initial).over(whole), initial)))
    blank = ~F.col("text").rlike(VISIBLE)
    cut = ~F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "").rlike(r"[.!?]\z")
    fault = F.when(blank, "blank").when(F.col("again"), "duplicate").when(cut, "truncated").otherwise("")
    rows = rows.withColumn("fault", fault).withColumn(
        "code", F.when(F.col("fault").isin("blank", "duplicate"), GONE).otherwise(_code(F.col("role"), F.col("fault") == "truncated")))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    one = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("place", "role", "text", "code"))).alias("turns"))
    mend = F.pandas_udf(repairs, "cost long, audit string, places array<int>, roles array<string>")
    one = one.withColumn("mend", mend(F.array_join("turns.code", "")))
    old = lambda place: F.get("turns", place - 1)
    repaired = F.zip_with("mend.places", "mend.roles", lambda place, role: F.struct(
        F.coalesce(role, old(place)["role"]).alias("role"), F.coalesce(old(place)["text"], F.lit("")).alias("text")))
    return one.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "mend.cost", "mend.audit",
                      repaired.alias("repaired"))
