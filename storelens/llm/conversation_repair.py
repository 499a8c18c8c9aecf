"""Repair of conversations at the least cost, by dynamic programming over runs of turns.

A conversation is well formed if an optional system turn is followed by one or more pairs of a
user's and an assistant's turn, or if it has no turns at all. Turns may be kept, given another
role or deleted, and empty ones may be inserted; a blank turn or one seen earlier has to go, and a
truncated one that stays costs extra.

Only a turn's role and fault decide what its edits cost, so equal neighbours form a run. A turn's
effect on the states of the grammar is a matrix of costs, whose products add and take the least. A
run is crossed with the binary powers of its matrix, which are kept. The edits are then read off
from start to end: at each place the first letter that still leads to the least cost.

Turns are sorted into ranges, so a conversation of any length is spread over many tasks. Those that
lie within one range are repaired there. Of the others, each block of turns is reduced to the
matrix of its own costs, and only then do the blocks of a conversation meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import add

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import Scratch

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs; the last is added to what stays
BLOCK_TURNS, BLOCK_CHARACTERS = 1000, 1 << 20  # from which a conversation is cut into blocks

SPACES = " \t\n\v\f\r"
NEVER = 1 << 50
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns end with so far
FOLLOWS = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (0, NEVER, NEVER, 0)  # a conversation may end without turns or after an assistant's
NEW_TURN = {state: next(r for r in "ua" if r in follows) for state, follows in FOLLOWS.items()}
ROLES = {"u": "user", "a": "assistant"}

Costs = tuple[int, ...]  # one for each state
Block = dict  # roles, texts and whatever else a row of blocks holds


def edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done to a turn, letters in order.

    A symbol is the role's initial (other roles are `o`), in upper case if the turn is truncated,
    or `x` for a turn that must be deleted."""
    yield "D", DELETE, state
    if symbol != "x":
        extra, follows = TRUNCATED * symbol.isupper(), FOLLOWS[state]
        if symbol.lower() in follows:
            yield "K", KEEP + extra, follows[symbol.lower()]
        yield "R", REROLE + extra, follows[NEW_TURN[state]]


def with_insertions(costs: Costs) -> Costs:
    """Costs to the end from each state if turns may be inserted first."""
    for _ in costs:
        costs = tuple(min(c, INSERT + costs[FOLLOWS[s][NEW_TURN[s]]]) for s, c in enumerate(costs))
    return costs


AT_END = with_insertions(ENDS)


@lru_cache
def _power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least costs between states over 2**exponent turns of one kind: [state before][state after]."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(a + half[via][after] for via, a in enumerate(row)) for after in range(4)) for row in half)
    single = []
    for after in range(4):
        ends = tuple(min([c for _, c, s in edits(symbol, state) if s == after], default=NEVER) for state in range(4))
        single.append(with_insertions(ends))
    return tuple(zip(*single, strict=True))


def cross(symbol: str, count: int, costs: Costs) -> Costs:
    """Costs to the end from before a run of `count` equal turns, given those from behind it."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            costs = tuple(min(NEVER, *map(add, row, costs)) for row in _power(symbol, exponent))
    return costs


def runs_of(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, len(list(group))) for symbol, group in groupby(symbols)]


def read_edits(symbols: str, state: int, behind: Costs, last: bool) -> tuple[str, int]:
    """The least letters of the cheapest edits, and the state after them.

    `behind` are the costs from after the symbols to the end; turns may be inserted there only if
    they are the conversation's `last`."""
    runs = runs_of(symbols)
    bounds = [behind]
    for symbol, count in reversed(runs):
        bounds.append(cross(symbol, count, bounds[-1]))
    letters = []
    for (symbol, count), after in zip(runs, bounds[-2::-1], strict=True):
        inside = [after]
        for _ in range(count):
            inside.append(cross(symbol, 1, inside[-1]))
        for k in range(count, 0, -1):
            while True:
                least = inside[k][state]
                options = [(letter, inside[k - 1][s], s) for letter, cost, s in edits(symbol, state)
                           if cost + inside[k - 1][s] == least]
                new = FOLLOWS[state][NEW_TURN[state]]
                if INSERT + inside[k][new] == least:
                    options.append(("I", inside[k][new], new))
                letter, _, state = min(options)
                letters.append(letter)
                if letter != "I":
                    break
    while last and ENDS[state]:
        letters.append("I")
        state = FOLLOWS[state][NEW_TURN[state]]
    return "".join(letters), state


_read_short = lru_cache(1 << 16)(read_edits)


class Repair:
    """One conversation, taken block by block; holds its letters and digests, not its texts."""

    def __init__(self) -> None:
        self.seen: set[bytes] = set()
        self.state, self.first, self.digest = EMPTY, True, hashlib.sha256()
        self.initial = self.turn = self.low = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.audit: list[str] = []

    def symbols(self, block: Block) -> str:
        """Symbols of a block's turns; counts its faults on the way."""
        found = []
        for role, text, turn in zip(block["roles"], block["texts"], block["turns"], strict=True):
            initial = role[:1]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if turn is not None:
                self.low = turn if self.low is None else self.low
                self.turns += turn != self.turn
                self.turn = turn
            stripped = text.rstrip(SPACES)
            key = turn_key(role, text)
            if not stripped:
                self.blank += 1
                found.append("x")
            elif key in self.seen:
                self.duplicate += 1
                found.append("x")
            else:
                symbol = initial if initial in ("s", "u", "a") else "o"
                cut = stripped[-1] not in ".!?"
                self.truncated += cut
                found.append(symbol.upper() if cut else symbol)
            self.seen.add(key)
        return "".join(found)

    def add(self, block: Block, behind: Costs, last: bool) -> None:
        """Repair the next block, given the costs from after it to the conversation's end."""
        symbols = self.symbols(block)
        read = _read_short if len(symbols) <= 32 else read_edits
        letters, end = read(symbols, self.state, behind, last)
        self.audit.append(letters)
        kept = zip(symbols, block["roles"], block["texts"], strict=True)
        for letter in letters:
            symbol, role, text = ("", "", "") if letter == "I" else next(kept)
            if letter == "D":
                self.cost += DELETE
                continue
            new = NEW_TURN[self.state]
            if letter == "K":
                self.cost += KEEP
                new = symbol.lower()
            else:
                self.cost += INSERT if letter == "I" else REROLE
                role = ROLES[new]
            self.cost += TRUNCATED * symbol.isupper()
            self.state = FOLLOWS[self.state][new]
            self.digest.update(f"{'' if self.first else chr(10)}{role}:{text}".encode())
            self.first = False
        assert self.state == end

    def result(self) -> dict:
        gaps = 0 if self.low is None else self.turn - self.low + 1 - self.turns
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated,
                "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def turn_key(role: str, text: str) -> bytes:
    """Digest of a turn's role and text, which tells repeated turns."""
    return hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()


def _cut(batches: Iterable[pa.RecordBatch], most_turns: int) -> Iterator[Block]:
    """Blocks of consecutive turns of one conversation, from sorted rows."""
    block, size = None, 0
    for batch in batches:
        for key, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if block is None or key != block["id"] or len(block["roles"]) >= most_turns or size >= BLOCK_CHARACTERS:
                if block is not None:
                    yield block
                block, size = {"id": key, "roles": [], "texts": [], "turns": []}, 0
            block["roles"].append(role)
            block["texts"].append(text)
            block["turns"].append(turn)
            size += len(text)
    if block is not None:
        yield block


def _fields(id_type: pa.DataType) -> pa.Schema:
    counts = [pa.field(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    result = pa.struct([*counts, pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())])
    return pa.schema([("id", id_type), ("part", pa.int32()), ("nth", pa.int64()), ("result", result), ("roles", pa.list_(pa.string())),
                      ("texts", pa.list_(pa.string())), ("turns", pa.list_(pa.int64())), ("keys", pa.list_(pa.binary()))])


def _first_pass(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[pa.RecordBatch]:
    """Repaired conversations, and the blocks of those that are long or may go on in other ranges."""
    part, held, is_open, rows, size = TaskContext.get().partitionId(), None, True, [], 0
    first = next(batches, None)
    if first is None:
        return
    schema = _fields(first.schema.field(0).type)
    blocks = _cut(chain([first], batches), most_turns)
    for nth, block in enumerate(chain(blocks, [None])):
        if held is not None:
            goes_on = block is None or block["id"] == held["id"]  # the range's last one may go on
            if is_open or goes_on:
                keys = sorted(set(map(turn_key, held["roles"], held["texts"])))
                rows.append({**held, "part": part, "nth": nth, "keys": keys})
                size += sum(map(len, held["texts"]))
            else:
                repair = Repair()
                repair.add(held, AT_END, True)
                rows.append({"id": held["id"], "result": repair.result()})
            is_open = goes_on
        held = block
        if len(rows) >= 1000 or size >= BLOCK_CHARACTERS:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _own_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's matrix: least costs from its states before to each state after."""
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            repair = Repair()
            repair.seen = set(block["seen"] or ())
            runs, matrix = runs_of(repair.symbols(block))[::-1], []
            for after in range(4):
                costs = tuple(0 if state == after else NEVER for state in range(4))
                for symbol, count in runs:
                    costs = cross(symbol, count, costs)
                matrix += costs
            rows.append({"part": block["part"], "nth": block["nth"], "matrix": matrix})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("nth", pa.int64()), ("matrix", pa.list_(pa.int64()))]))


def _costs_behind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a conversation, the costs from after it to the end."""
    schema = pa.schema([("part", pa.int32()), ("nth", pa.int64()), ("behind", pa.list_(pa.int64())), ("last", pa.bool_())])
    for batch in batches:
        for blocks in batch.column(0).to_pylist():
            behind, last, rows = AT_END, True, []
            for block in reversed(blocks):
                rows.append({"part": block["part"], "nth": block["nth"], "behind": behind, "last": last})
                columns = [block["matrix"][4 * after : 4 * after + 4] for after in range(4)]
                behind = tuple(min(NEVER, *(columns[after][s] + behind[after] for after in range(4))) for s in range(4))
                last = False
            yield pa.RecordBatch.from_pylist(rows, schema)


def _second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired conversations from their blocks in order."""
    repair = None
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            repair = repair or Repair()
            repair.seen = set(block["seen"] or ())
            repair.add(block, tuple(block["behind"]), block["last"])
            if block["last"]:
                rows.append({"id": block["id"], "result": repair.result()})
                repair = None
        yield pa.RecordBatch.from_pylist(rows, pa.schema([_fields(batch.schema.field("id").type).field(n) for n in ("id", "result")]))


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text", most_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each conversation: what is wrong with it, and its cheapest repair.

    gaps: turn numbers missing between the smallest and the largest one.
    blank, duplicate, truncated: turns by their first fault: no text, role and text seen earlier,
    no full stop, exclamation or question mark at the end.
    illegal: neighbours whose roles can't follow each other.
    cost, audit: the cheapest edits, one letter each (Keep, Rerole, Delete, Insert); of equal ones
    the first in the alphabet. repaired_sha256: digest of the repaired turns, `role:text` by line.

    Turns are taken by number, null first; those that share one come in a fixed order of no
    meaning. Null roles and texts count as empty, and turns without an id are one conversation.
    `ids` may name conversations that have no turns left; their repair is empty. A conversation's
    digest is a single chain, so the texts of one that spans several blocks run through one task,
    which holds a block at a time; everything else about it is spread."""
    scratch = Scratch(turns.sparkSession, "conversation-repair")
    of = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"),
                        of(role_column).alias("role"), of(text_column).alias("text"))
    order = ["id", "turn", F.xxhash64("role", "text")]
    id_type = dict(rows.dtypes)["id"]
    schema = (f"id {id_type}, part int, nth long, result struct<{RESULT}>, roles array<string>, texts array<string>, "
              "turns array<long>, keys array<binary>")
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = scratch.store(sorted_rows.mapInArrow(lambda batches: _first_pass(batches, most_turns), schema), "first-pass")

    # What earlier blocks of the same conversation hold already.
    blocks = found.where("result is null").drop("result")
    keys = blocks.select("id", "part", "nth", F.explode("keys").alias("key"))
    first = keys.groupBy("id", "key").agg(F.min(F.struct("part", "nth")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = keys.alias("k").join(first.alias("f"), F.col("k.id").eqNullSafe(F.col("f.id")) & (F.col("k.key") == F.col("f.key")))
    again = again.where(F.struct("part", "nth") > F.col("first")).groupBy("part", "nth").agg(F.collect_list("k.key").alias("seen"))
    blocks = scratch.store(blocks.drop("keys").join(again, ["part", "nth"], "left"), "blocks")

    own = blocks.mapInArrow(_own_costs, "part int, nth long, matrix array<long>")
    own = own.join(blocks.select("part", "nth", "id"), ["part", "nth"])
    chains = own.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("part", "nth", "matrix"))).alias("blocks"))
    behind = chains.select("blocks").mapInArrow(_costs_behind, "part int, nth long, behind array<long>, last boolean")
    in_order = blocks.join(behind, ["part", "nth"]).repartition("id").sortWithinPartitions("id", "part", "nth")
    rest = in_order.mapInArrow(_second_pass, f"id {id_type}, result struct<{RESULT}>")

    repaired = found.where("result is not null").select("id", "result").union(rest)
    if ids is not None:
        known = ids.select(F.col(id_column).alias("known")).distinct()
        repaired = known.join(repaired, F.col("known").eqNullSafe(F.col("id")), "left").select(F.col("known").alias("id"), "result")
        nothing = F.struct(*(F.lit(v).alias(k) for k, v in Repair().result().items())).cast(f"struct<{RESULT}>")
        repaired = repaired.withColumn("result", F.coalesce("result", nothing))
    return repaired.select(F.col("id").alias(id_column), "result.*")
