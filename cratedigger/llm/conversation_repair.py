"""Conversations brought into the order system, user, assistant, user, assistant, ... at least cost.

Rows can be kept, given another role or deleted, and empty turns can be inserted. The cheapest set of
edits comes from weighted interval parsing. A nonterminal of the repair grammar stands for the edits
that lead from one point of that order to another, so every rule has two nonterminals on its right, as
Chomsky's normal form asks. A cell holds, for each nonterminal, the least (cost, audit) over a span of
rows. It comes out the same wherever the span is split; hence spans are joined in pairs, by length,
until one covers the conversation.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Points of the wanted order, and where a role's initial leads from each. A conversation may end at
# the start or after an assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
ENDS = (START, AFTER_ASSISTANT)
POINTS = range(4)

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# What the parser sees of a row: its role's initial (``x`` if no order allows it) in lower case, in
# upper case if its text is truncated, or ``-`` if it must go.
MUST_GO = "-"

WHITE = r"\x20\x09-\x0D"


def _least(edits: list[tuple]) -> tuple:
    """A cell: the best (from, to, cost, audit) for each pair of points."""
    best = {}
    for start, end, cost, audit in edits:
        if (start, end) not in best or (cost, audit) < best[start, end]:
            best[start, end] = cost, audit
    return tuple((*points, *value) for points, value in sorted(best.items()))


def _join(left: tuple, right: tuple) -> tuple:
    """The cell of two neighboring spans. Audits of one span and cost never begin with one another, so
    the least of the whole is made of the least of its parts."""
    return _least([(start, end, cost + more, audit + then) for start, middle, cost, audit in left
                   for begin, end, more, then in right if middle == begin])


join_short = lru_cache(maxsize=4096)(_join)


def _inserted() -> tuple:
    """The closure of insertions: nothing, or as many empty turns as lead from one point to another."""
    step = [(start, end, INSERT, "I") for (start, role), end in NEXT.items() if role != "s"]
    none = [(point, point, 0, "") for point in POINTS]
    cell = _least(none + step)
    for _ in POINTS:
        cell = _join(cell, cell)
    return cell


INSERTED = _inserted()


@lru_cache(maxsize=64)
def row_cell(symbol: str) -> tuple:
    """The edits of one row, followed by any insertions."""
    edits = [(point, point, DELETE, "D") for point in POINTS]
    if symbol != MUST_GO:
        extra = TRUNCATED if symbol.isupper() else 0
        edits += [(start, end, extra, "K") for (start, role), end in NEXT.items() if role == symbol.lower()]
        edits += [(start, end, REROLE + extra, "R") for (start, role), end in NEXT.items() if role != "s"]
    return _join(_least(edits), INSERTED)


def cheapest_repair(symbols: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, ties to the audit that sorts first.

    The audit has one initial per edit, in order: Keep, Rerole, Delete or Insert.
    """
    cells = [row_cell(symbol) for symbol in symbols]
    join = join_short
    while len(cells) > 1:
        cells = [join(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
        join = join_short if len(cells[0][0][3]) < 64 else _join
    whole = _join(INSERTED, cells[0]) if cells else INSERTED
    return min((cost, audit) for start, end, cost, audit in whole if start == START and end in ENDS)


def repaired_rows(symbols: str, audit: str) -> list[tuple[int, str | None]]:
    """The repaired turns as (row or -1 if inserted, new role or None if kept)."""
    out, row, point = [], 0, START
    for edit in audit:
        if edit in "RI":
            role = "assistant" if point == AFTER_USER else "user"
            out.append((row if edit == "R" else -1, role))
            point = NEXT[point, role[0]]
        elif edit == "K":
            out.append((row, None))
            point = NEXT[point, symbols[row].lower()]
        row += edit != "I"
    return out


def _parsed(symbols: pd.Series) -> pd.DataFrame:
    @lru_cache(maxsize=4096)
    def repair(text: str) -> tuple:
        cost, audit = cheapest_repair(text)
        return cost, audit, [{"row": row, "role": role} for row, role in repaired_rows(text, audit)]

    return pd.DataFrame([repair(text) for text in symbols], columns=["cost", "audit", "plan"])


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired ``turns``.

    - ``gaps``: numbers missing between its first and last turn;
    - ``blank``, ``duplicate``, ``truncated``: rows by their first fault. Blank texts have nothing but
      white space, duplicates repeat role and text of an earlier row, and truncated texts don't end in
      ``.``, ``!`` or ``?``;
    - ``illegal``: neighboring rows whose roles may not follow each other;
    - ``cost`` and ``audit`` of the edits. Blank and duplicate rows are always deleted;
    - ``turns``: array of (role, text).

    Rows are taken by ``order`` (missing first), ties by role and text. Missing roles and texts count as
    empty, and a row with an empty or unknown role needs another one. Rows without a conversation id form
    one conversation. Other columns are ignored; an empty table gives no rows.

    A conversation is one row of the result, so its texts meet in one task. Only a letter for each row is
    sent to the parser.
    """
    source = turns.select(F.col(conversation).alias("conv"), F.col(order).alias("turn"),
                          F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    seen = Window.partitionBy("conv", "role", "text").orderBy("n")
    initial, before = F.substring("role", 1, 1), F.lag("initial").over(in_order)
    rows = (source.withColumn("initial", initial)
            .withColumns({"n": F.row_number().over(in_order), "before": before, "last": F.lag("turn").over(in_order)})
            .withColumn("again", F.row_number().over(seen) > 1))
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE}]"), "blank").when(F.col("again"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated").otherwise(""))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    rows = rows.withColumn("fault", fault).withColumn(
        "symbol", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))

    def rows_where(condition: Column) -> Column:
        return F.count_if(F.coalesce(condition, F.lit(False)))

    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last"))
    gaps = F.max("turn") - F.min("turn") + 1 - rows_where(new_turn)
    whole = rows.groupBy("conv").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[rows_where(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        rows_where(~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("n", "symbol", "role", "text"))).alias("rows"))
    parse = F.pandas_udf(_parsed, "cost long, audit string, plan array<struct<row: int, role: string>>")
    parsed = whole.withColumn("repair", parse(F.array_join("rows.symbol", "")))

    def turn(step: Column) -> Column:
        row = F.get("rows", step.row)
        return F.struct(F.coalesce(step.role, row.role).alias("role"), F.when(step.row < 0, "").otherwise(row.text).alias("text"))

    return parsed.select(F.col("conv").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal",
                         "repair.cost", "repair.audit", F.transform("repair.plan", turn).alias("turns"))
