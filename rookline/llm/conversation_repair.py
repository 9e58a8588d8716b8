"""Cheapest repairs of conversations whose messages are missing, repeated, cut off or out of turn.

A sound conversation is empty, or an optional system message followed by user
and assistant messages in turn, ending with the assistant. Conversations differ
in their texts but hardly in their shape, so each is reduced to a signature, a
letter per message for its role and fault. What is cheapest from some message on
depends on the rest of the signature alone, so signatures are merged from their
ends: sorted by their reverse, those with a common ending follow one another,
and a node of this automaton, one for each distinct ending, is solved once for
every state of the grammar, however many conversations run through it.

Every conversation is read as a stream, so a very long one takes a few bytes of
memory per message. Its digest has to be computed in order, which is why one
conversation stays in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

# What a message can be in a signature, besides its role's initial (in upper case if its text is cut off).
OTHER_ROLE = "o"
USELESS = "x"  # blank, or a repetition

REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 2, 3, 2, 1

# The grammar: which message may follow in each state (its initial) and the state it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
SPEAKER = ["user", "user", "assistant", "user"]  # whom an inserted or reassigned message goes to
SPOKEN = [USER, USER, ASSISTANT, USER]           # the state after it
MAY_END = [True, False, False, True]

Node = list[tuple[int, str, int]]  # per state: cost to the end, the next edit's initial, the state after it


def _with_insertions(node: Node) -> Node:
    """The node's choices, with messages inserted first where that is cheaper (or as cheap and first by letter)."""
    for _ in SPOKEN:
        node = [min(choice, (INSERT_COST + node[SPOKEN[state]][0], "I", SPOKEN[state])) for state, choice in enumerate(node)]
    return node


LAST_NODE = _with_insertions([(0, "", state) if end else (1 << 60, "Z", state) for state, end in enumerate(MAY_END)])


def solve_node(letter: str, rest: Node) -> Node:
    """Cheapest edits in every state for a message with this letter before ``rest``."""
    role, cut_off = letter.lower(), CUT_OFF_COST * letter.isupper()
    node = []
    for state in range(len(FOLLOWS)):
        choices = [(DELETE_COST + rest[state][0], "D", state)]
        if letter != USELESS:
            after = SPOKEN[state]
            choices.append((REROLE_COST + cut_off + rest[after][0], "R", after))
            if role in FOLLOWS[state]:
                after = FOLLOWS[state][role]
                choices.append((cut_off + rest[after][0], "K", after))
        node.append(min(choices))
    return _with_insertions(node)


def solve_signatures(signatures: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """``(signature, cost, audit)``: each edit's initial in order, ``K`` (keep), ``R`` (reassign), ``D`` or ``I``.

    Signatures come sorted by their reverse, so only the part before the ending
    shared with the one before needs new nodes.
    """
    before, nodes = "", [LAST_NODE]
    for signature in signatures:
        ending = signature[::-1]
        shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(before, ending)))
        del nodes[shared + 1:]
        for letter in ending[shared:]:
            nodes.append(solve_node(letter, nodes[-1]))
        before, place, state, audit = ending, len(ending), START, []
        while nodes[place][state][1]:
            _, edit, state = nodes[place][state]
            audit.append(edit)
            place -= edit != "I"
        yield signature, nodes[-1][START][0], "".join(audit)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in held], schema)


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _outline(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Signature and counts of each conversation, from its messages in order."""
    key, held = None, None
    for row_key, turn, role, fault in rows:
        if held is None or row_key != key:
            if held is not None:
                yield (key, *_summary(*held))
            key, held = row_key, ([], [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), [0, None, None])
        letters, last, faults, turns = held
        initial = role[:1]
        if fault in faults:
            faults[fault] += 1
        letter = initial if initial in ("s", "u", "a") else OTHER_ROLE
        letters.append({"blank": USELESS, "duplicate": USELESS, "truncated": letter.upper()}.get(fault, letter))
        if last and last[0] + initial not in ("su", "ua", "au"):
            faults["illegal"] = faults.get("illegal", 0) + 1
        last[:] = [initial]
        if turn is not None and turn != turns[2]:
            turns[:] = [turns[0] + 1, turn if turns[1] is None else turns[1], turn]
    if held is not None:
        yield (key, *_summary(*held))


def _summary(letters: list[str], last: list[str], faults: dict[str, int], turns: list) -> tuple:
    distinct, first, final = turns
    gaps = final - first + 1 - distinct if distinct else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], faults.get("illegal", 0), "".join(letters)


def _rewrite(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Digest of each repaired conversation: its audit comes first, then its messages in order."""
    key, repair = None, None
    for row_key, audit, role, text in rows:
        if audit is not None:
            if repair is not None:
                yield key, repair.finish()
            key, repair = row_key, Repair(audit)
        else:
            repair.take(role, text)
    if repair is not None:
        yield key, repair.finish()


class Repair:
    """Follows an audit over the messages of one conversation."""

    def __init__(self, audit: str):
        self.audit, self.place, self.state = audit, 0, START
        self.digest, self.written = hashlib.sha256(), False

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
        self.written = True

    def _insertions(self) -> None:
        while self.audit[self.place:self.place + 1] == "I":
            self._write(SPEAKER[self.state], "")
            self.state, self.place = SPOKEN[self.state], self.place + 1

    def take(self, role: str, text: str) -> None:
        self._insertions()
        edit = self.audit[self.place]
        self.place += 1
        if edit == "R":
            self._write(SPEAKER[self.state], text)
            self.state = SPOKEN[self.state]
        elif edit == "K":
            self._write(role, text)
            self.state = FOLLOWS[self.state][role[0]]

    def finish(self) -> str:
        self._insertions()
        return self.digest.hexdigest()


def repair_conversations(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Faults of every conversation and its cheapest repair, one row per ``key``.

    Messages go by ``turn`` (NULL first); those of one turn by role, then text.
    A NULL role or text counts as one space, a NULL key as a key of its own. A
    message's first fault counts: ``blank``, ``duplicate`` (role and text came
    earlier), ``truncated`` (the text's last visible character ends no sentence).
    ``gaps`` are turns missing between the first and the last, ``illegal``
    neighbours that break the order of roles. ``cost`` and ``audit`` give the
    cheapest edits (of several, the first by letters), and ``repaired_sha256``
    the digest of the repaired ``role:text`` lines. Other columns are ignored; an
    empty table gives an empty table.
    """
    kind = messages.schema[key].dataType
    rows = messages.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                           F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    # Texts stay behind in the first pass: their beginning and digest put messages of one turn in order.
    order = ["turn", "role", "start", "digest"]
    rows = rows.withColumns({"start": F.left("text", F.lit(64)), "digest": F.md5("text")})
    visible = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(visible == "", "blank").when(~F.right(visible, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    earlier = Window.partitionBy("key", "role", "digest").orderBy("turn")
    light = rows.select("key", *order, fault.alias("fault")).repartition("key") \
        .withColumn("copy", F.row_number().over(earlier)) \
        .withColumn("fault", F.when((F.col("copy") > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault")))

    counts = [T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal")]
    outline = _mapped(light.sortWithinPartitions("key", *order).select("key", "turn", "role", "fault"), _outline,
                      [T.StructField("key", kind), *counts, T.StructField("signature", T.StringType())])
    outlines = stored(outline, "conversation-outlines")
    # One partition holds neighbouring signatures, so shared endings are solved where they meet.
    signatures = outlines.select("signature").distinct().repartitionByRange(F.reverse("signature")) \
        .sortWithinPartitions(F.reverse("signature"))
    solved = _mapped(signatures, lambda found: solve_signatures(x for x, in found), [
        T.StructField("signature", T.StringType()), T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])
    audits = stored(outlines.join(solved, "signature").drop("signature"), "conversation-audits")

    merged = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(audits.select("key", "audit"), allowMissingColumns=True)
    in_order = merged.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), *order)
    digests = _mapped(in_order.select("key", "audit", "role", "text"), _rewrite,
                      [T.StructField("key", kind), T.StructField("repaired_sha256", T.StringType())])
    return audits.join(digests.withColumnRenamed("key", "_key"), F.col("key").eqNullSafe(F.col("_key"))) \
        .select(F.col("key").alias(key), *[x.name for x in counts], "cost", "audit", "repaired_sha256")


def _mapped(df: DataFrame, function, fields: list[T.StructField]) -> DataFrame:
    """``df`` through a function from rows to rows, a partition at a time."""
    schema = T.StructType(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _batches(function(_stream(batches)), to_arrow_schema(schema))

    return df.mapInArrow(run, schema)
