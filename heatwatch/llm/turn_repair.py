"""Repairs the structure of conversations: an optional system turn, then user and assistant in turn.

Blank and repeated turns go; others may get another role, go too, or have an empty turn put
before them. Of all ways to reach the wanted structure, the cheapest one is taken. It is found
by aligning a conversation's turns with the wanted roles (Wagner and Fischer, 1974), for every
length that these can have. Only cells that a known repair's cost allows are computed
(Ukkonen, 1985).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from heatwatch.session import shared_dir

DELETE, INSERT, KEEP, REROLE = "DIKR"
#: What an edit costs. A turn that is cut off costs one more if it stays.
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\x0b\f\r"
_NEVER = 1 << 29


# ---- one conversation -------------------------------------------------------------------


def _known_cost(turns: str) -> int:
    """The cost of a repair that never looks ahead."""
    cost, wanted, others, system = 0, "u", 0, False
    for turn in turns:
        if turn == "-":
            cost += COSTS[DELETE]
            continue
        role = turn.lower()
        cost += turn != role
        if role == "s" and not (others or system):
            system = True
            continue
        others += 1
        if role in ROLES and role != wanted:
            cost += COSTS[INSERT]
            continue
        cost += COSTS[KEEP] if role == wanted else COSTS[REROLE]
        wanted = "a" if wanted == "u" else "u"
    missing = 2 if system and not others else int(wanted == "a")
    return cost + missing * COSTS[INSERT]


class _Alignment:
    """The least costs to align the last turns with the last wanted roles.

    All lengths share one table: what is still wanted always ends with an assistant, so its
    length alone tells its roles. Row ``i`` has the costs from turn ``i`` on; its middle
    column stands for as many wanted roles as there are turns left to use, and ``reach``
    columns on either side are all that the known cost allows. A second table has the costs
    while the system turn is still to come. Only every ``stride``-th row is stored, and the
    rows between are computed again when they are needed.
    """

    def __init__(self, turns: str):
        self.turns, self.n = turns, len(turns)
        usable = np.frombuffer(turns.encode(), np.uint8) != ord("-")
        self.left = np.append(np.cumsum(usable[::-1])[::-1], 0)
        least = COSTS[DELETE] * turns.count("-") + sum(turn.isupper() for turn in turns)
        self.reach = (_known_cost(turns) - least) // 2 + 1
        self.columns = np.arange(2 * self.reach + 1)
        self.stride = max(16, int(self.n**0.5))
        wanted = self.wanted(self.n)
        last = self._with_inserts(np.where(wanted == 0, 0, _NEVER), wanted)
        row = last, np.full(len(last), _NEVER)
        self.stored, self.block = {self.n: row}, {}
        for i in range(self.n - 1, -1, -1):
            row = self._row(i, row)
            if i % self.stride == 0:
                self.stored[i] = row

    def wanted(self, i: int) -> np.ndarray:
        """How many roles are still wanted, for each column of row ``i``."""
        return self.columns + (self.left[i] - self.reach)

    def _with_inserts(self, costs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        steps = COSTS[INSERT] * self.columns
        return np.where(wanted < 0, _NEVER, np.minimum.accumulate(np.where(wanted < 0, _NEVER, costs) - steps) + steps)

    def _row(self, i: int, below: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        turn, wanted = self.turns[i], self.wanted(i)
        costs, with_system = below
        if turn == "-":
            return self._with_inserts(costs + COSTS[DELETE], wanted), with_system + COSTS[DELETE]
        role, cut_off = turn.lower(), turn.isupper()
        same, system = np.append(costs[1:], _NEVER), np.append(with_system[1:], _NEVER) + COSTS[DELETE]
        fits = wanted % 2 == "ua".index(role) if role in ROLES else False
        used = np.where(wanted > 0, costs + np.where(fits, COSTS[KEEP], COSTS[REROLE]) + cut_off, _NEVER)
        if role == "s":
            system = np.minimum(system, same + cut_off)
        return self._with_inserts(np.minimum(same + COSTS[DELETE], used), wanted), system

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if i in self.stored:
            return self.stored[i]
        if i not in self.block:
            end = min(self.n, (i // self.stride + 1) * self.stride)
            row, self.block = self.stored[end], {}
            for k in range(end - 1, i - 1, -1):
                row = self.block[k] = self._row(k, row)
        return self.block[i]

    def at(self, i: int, table: int, wanted: np.ndarray, cost: int) -> np.ndarray:
        """Those of the numbers ``wanted`` that have this cost in row ``i``."""
        column = wanted - self.left[i] + self.reach
        inside = (column >= 0) & (column < len(self.columns))
        return wanted[inside][self.row(i)[table][column[inside]] == cost]

    def edits(self) -> Iterator[tuple[str, str | None]]:
        """The cheapest edits with the role that an edit gives, if any.

        Of equally cheap repairs, of any length, the one whose letters come first in the
        alphabet is taken: all of them are followed at once, and those that could go on with
        a later letter only are dropped.
        """
        wanted, (costs, with_system) = self.wanted(0), self.row(0)
        whole = (wanted >= 0) & (wanted % 2 == 0)
        cost = int(min(costs[whole].min(), with_system[whole & (wanted > 0)].min(initial=_NEVER)))
        plain, system, i = wanted[whole & (costs == cost)], wanted[whole & (wanted > 0) & (with_system == cost)], 0
        while i < self.n or cost:
            turn = self.turns[i] if i < self.n else None
            usable, cut_off = turn not in (None, "-"), bool(turn) and turn.isupper()
            role = turn.lower() if usable else None
            for edit in (DELETE, INSERT, KEEP, REROLE):
                left, further, later = cost - COSTS[edit], i + (edit != INSERT), system[:0]
                if edit == INSERT:
                    found = self.at(i, 0, plain[plain > 0] - 1, left)
                elif turn is None:
                    continue
                elif edit == DELETE:
                    found, later = self.at(further, 0, plain, left), self.at(further, 1, system, left)
                elif not usable:
                    continue
                elif edit == KEEP and role == "s":
                    found = self.at(further, 0, system, left - cut_off)
                else:
                    fits = plain % 2 == "ua".index(role) if role in ROLES else np.zeros(len(plain), bool)
                    found = self.at(further, 0, plain[(plain > 0) & (fits == (edit == KEEP))] - 1, left - cut_off)
                if len(found) or len(later):
                    break
            given = ROLES["au"[int(found[0]) % 2]] if edit in (INSERT, REROLE) else None
            yield edit, given
            cost = left - (cut_off if edit in (KEEP, REROLE) else 0)
            plain, system, i = found, later, further


@lru_cache(maxsize=10_000)
def _short_repair(turns: str) -> tuple[tuple[str, str | None], ...]:
    return tuple(_Alignment(turns).edits())


def cheapest_edits(turns: str) -> Iterable[tuple[str, str | None]]:
    """The edits of one conversation, each with the role that it gives, if any.

    A turn is the initial of its role (``s``, ``u``, ``a``, or ``o`` for others), in upper
    case if it is cut off, or ``-`` if it has to go.
    """
    return _short_repair(turns) if len(turns) <= 12 else _Alignment(turns).edits()


# ---- all conversations ------------------------------------------------------------------


def judge_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its ``place`` (from 1) in the conversation and its ``fault``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. NULL
    roles and texts become one blank, and rows with a NULL ``conv_id`` are one conversation.
    Turns are in order of ``turn`` (NULLs first), then role and text. The first fault that
    applies counts: ``blank``, ``duplicate`` (role and text were there before) or
    ``truncated`` (the text doesn't end with ``.``, ``!`` or ``?``). ``initial`` is that of the
    role; ``initial_before`` and ``turn_before`` are those of the row before.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    before = {"initial_before": F.lag("initial").over(order), "turn_before": F.lag("turn").over(order)}
    placed = filled.withColumn("initial", F.substring("role", 1, 1)).withColumns({"place": F.row_number().over(order)} | before)
    times = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("times") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return placed.withColumn("times", times).withColumn("fault", fault).drop("times")


def _map_conversations(rows: DataFrame, place: str, function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """``conv_id`` and ``columns`` of the rows that ``function`` makes of each conversation's rows.

    A conversation's rows pass through one task in order of ``place``. However many there are,
    no more than a batch is held at once.
    """
    given = T.StructType([rows.schema["conv_id"]])
    made = T.StructType(given.fields + T.StructType.fromDDL(columns).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        found = ((conversation, *row) for conversation, own in groupby(records, itemgetter(0)) for row in function(own))
        schema = to_arrow_schema(made)
        while part := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), schema)], schema.names)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", place).mapInArrow(run, made)


def _edits_of(turns: Iterator[tuple]) -> Iterator[tuple]:
    place = 0
    for step, (edit, role) in enumerate(cheapest_edits("".join(symbol for _, _, symbol in turns))):
        place += edit != INSERT
        yield step, edit, role, None if edit == INSERT else place


def repaired_turns(judged: DataFrame) -> DataFrame:
    """The edits of every conversation and the turns that they give, from the rows of ``judge_turns``.

    ``conv_id``, ``step`` (the order of the edits), ``edit`` (one of ``DIKR``), ``role``,
    ``text`` and ``cost``. The text of an inserted turn is empty; deleted turns are listed
    as they were. The alignment sees one character for each turn, whatever its text.
    """
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    symbols = judged.select("conv_id", "place", symbol.alias("symbol"))
    steps = _map_conversations(symbols, "place", _edits_of, "step bigint, edit string, given string, at bigint").withColumnRenamed("conv_id", "conv")
    both = steps.join(judged, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")), "left")
    cost = F.create_map(*(F.lit(x) for pair in COSTS.items() for x in pair))[F.col("edit")]
    cut_off = (F.col("fault") == "truncated") & F.col("edit").isin(KEEP, REROLE)
    return both.select(
        F.col("conv").alias("conv_id"), "step", "edit", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        (cost + F.when(cut_off, 1).otherwise(0)).alias("cost"),
    )


def _summary_of(edits: Iterator[tuple]) -> Iterator[tuple]:
    digest, audit, total, between = hashlib.sha256(), [], 0, ""
    for _, _, edit, role, text, cost in edits:
        audit.append(edit)
        total += cost
        if edit != DELETE:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    yield total, "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and its cheapest repair.

    ``turns`` is as for ``judge_turns``. ``gaps`` counts the turn numbers missing between the
    first and the last, ``blank``, ``duplicate`` and ``truncated`` the turns with that fault,
    ``illegal`` the neighbours that no proper conversation has. ``cost`` and ``audit`` (a
    letter for each edit) tell the repair, and ``repaired_sha256`` is the hash of its turns,
    each as ``role:text``, joined by line ends.
    """
    shared_dir(turns.sparkSession)
    judged = judge_turns(turns).checkpoint()
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    illegal = F.count_if(~F.concat("initial_before", "initial").isin("su", "ua", "au")).alias("illegal")
    distinct = F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before")))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - distinct, F.lit(0)).cast("bigint").alias("gaps")
    measures = judged.groupBy("conv_id").agg(gaps, *faults, illegal)
    summaries = _map_conversations(repaired_turns(judged), "step", _summary_of, "cost bigint, audit string, repaired_sha256 string").withColumnRenamed("conv_id", "conv")
    return measures.join(summaries, F.col("conv").eqNullSafe(F.col("conv_id"))).drop("conv")
