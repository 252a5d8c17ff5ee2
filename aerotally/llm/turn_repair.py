"""Repairs the order of speakers in conversations at the least cost.

A good conversation is an optional system turn and then pairs of user and
assistant.  Each turn can be kept, given to another speaker or deleted, and an
empty turn can be inserted anywhere.  "The first k turns can end with speaker
q" is an item; an edit of the next turn derives further items from it, at a
cost.  An agenda pops the lightest item first.  As no edit makes an item
lighter, a popped item is final, and so is the first one that covers all turns.

Long conversations are cut into stretches.  Each stretch is solved on its own
for every speaker before it, and the results are joined in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.frames import stored
from aerotally.operators.ordering import numbered

STRETCH = 256  # turns that one search covers
JOINED = 8  # stretches joined at once
# Who may speak after whom, by first letters; "^" is the beginning.
AFTER = {"^": "su", "s": "u", "u": "a", "a": "u"}
ENDS = "^a"
FULL = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLANK = r"^[\x20\x09-\x0D]*\z"
CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"

# From one speaker to the next: (next, cost, first letters of the edits).
Edges = dict[str, list[tuple[str, int, str]]]


def edits(code: str) -> Edges:
    """What can be done to a turn: ``d`` must go, a capital is a truncated text, else the speaker's first letter."""
    late = TRUNCATED if code.isupper() else 0
    found: Edges = {}
    for last, allowed in AFTER.items():
        found[last] = [(last, DELETE, "D")]
        for speaker in allowed if code != "d" else "":
            if speaker == code.lower():
                found[last].append((speaker, KEEP + late, "K"))
            elif speaker in FULL:
                found[last].append((speaker, REROLE + late, "R"))
    return found


INSERTS: Edges = {last: [(speaker, INSERT, "I") for speaker in allowed if speaker in FULL] for last, allowed in AFTER.items()}


def lightest(steps: Sequence[Edges], begin: str, extra: Edges, goal: str = "") -> list[tuple[str, int, str]]:
    """The lightest way through all ``steps`` from ``begin`` to each last speaker.

    Lighter is cheaper, then the smaller string of edits.  An edit adds to the
    end of that string, so what is derived is never lighter than what it comes
    from.  ``extra`` edits consume no step.  With a ``goal`` the search ends at
    the first of its speakers.
    """
    agenda, final, found = [(0, "", 0, begin)], set(), []
    while agenda:
        cost, audit, at, last = heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(steps):
            if last in goal:
                return [(last, cost, audit)]
            found.append((last, cost, audit))
        else:
            for speaker, more, edit in steps[at].get(last, ()):
                heappush(agenda, (cost + more, audit + edit, at + 1, speaker))
        for speaker, more, edit in extra.get(last, ()):
            heappush(agenda, (cost + more, audit + edit, at, speaker))
    return found


@lru_cache(100_000)
def solved(codes: str) -> tuple[tuple[str, str, int, str], ...]:
    """The lightest edits of one stretch: (speaker before, last speaker, cost, edits)."""
    steps = [edits(code) for code in codes]
    return tuple((begin, *way) for begin in AFTER for way in lightest(steps, begin, INSERTS))


def joined(stretches: Sequence[Edges]) -> tuple[int, str]:
    """Cost and edits of a whole conversation."""
    while len(stretches) > JOINED:
        parts = [stretches[low : low + JOINED] for low in range(0, len(stretches), JOINED)]
        stretches = [{begin: lightest(part, begin, {}) for begin in AFTER} for part in parts]
    _, cost, audit = lightest(stretches, "^", {}, ENDS)[0]
    return cost, audit


def steps_of(audit: str, codes: str, first: int):
    """The turns that stay: (number of the turn or None if new, new speaker or None)."""
    last, at = "^", 0
    for edit in audit:
        if edit == "K":
            last = codes[at].lower()
            yield first + at, None
        elif edit in "RI":
            last = next(speaker for speaker in AFTER[last] if speaker in FULL)
            yield (first + at if edit == "R" else None), FULL[last]
        at += edit != "I"


def checked(turns: DataFrame) -> DataFrame:
    """Numbers all turns in order and names each one's first fault.

    Takes conv_id, turn, role and text, other columns are left out.  Turns are
    ordered by conversation, turn (nulls first), role and a digest of the
    text.  ``fault`` is blank, duplicate (role and text were there before),
    truncated (the text doesn't end in ``.``, ``!`` or ``?``) or null.  A null
    role or text is empty; turns without conv_id are one conversation.
    ``role_before`` and ``turn_before`` are null in a conversation's first turn.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).withColumn("said", F.md5("text"))
    before = {"conv_id": "conv_before", "role": "role_before", "turn": "turn_before"}
    rows = numbered(filled, ["conv_id", "turn", "role", "said"], "number", before=before)
    same = F.col("conv_id").eqNullSafe(F.col("conv_before")) & F.col("role_before").isNotNull()
    rows = rows.withColumns({c: F.when(same, F.col(c)) for c in ("role_before", "turn_before")}).drop("conv_before")

    # Only what is said more than once is looked up, and counted before it is moved.
    often = rows.groupBy("conv_id", "role", "said").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    often = often.select(*(F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "said", "first")))
    known = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("said") == F.col("_said"))
    fault = (
        F.when(F.col("text").rlike(BLANK), "blank")
        .when(F.col("number") > F.col("_first"), "duplicate")
        .when(F.col("text").rlike(CUT_OFF), "truncated")
    )
    return rows.join(often, known, "left").withColumn("fault", fault).drop("said", "_conv_id", "_role", "_said", "_first")


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1)).cast("long")


def planned(rows: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``checked`` turns.

    Returns conv_id, gaps (numbers missing between the first and last turn),
    blank, duplicate, truncated and illegal (neighbours that must not follow
    each other), cost, audit (first letters of the edits: Keep, Rerole, Delete
    or Insert), and what ``repaired`` needs: first and codes.
    """
    speaker = F.substring("role", 1, 1)
    code = F.when(F.col("fault").isin("blank", "duplicate"), "d").otherwise(F.when(speaker.isin("s", "u", "a"), speaker).otherwise("x"))
    code = F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    legal = F.concat(F.substring("role_before", 1, 1), speaker).isin("su", "ua", "au")
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    sums = ("blank", "duplicate", "truncated", "illegal", "turns")
    stretches = rows.groupBy("conv_id", F.floor(F.col("number") / STRETCH).alias("stretch")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("number", code.alias("code")))), lambda row: row["code"]), "").alias("codes"),
        F.min("number").alias("first"),
        *(_count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        _count(F.col("role_before").isNotNull() & ~legal).alias("illegal"),
        _count(new_turn).alias("turns"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
    )

    def solve(batches):
        for batch in batches:
            ways = [[dict(zip(("begin", "last", "cost", "audit"), way)) for way in solved(codes)] for codes in batch.column("codes").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, kind)], [*batch.schema.names, "ways"])

    kind = pa.list_(pa.struct([("begin", pa.string()), ("last", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
    ways = "ways array<struct<begin string, last string, cost long, audit string>>"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stretches.schema.fields)
    solved_stretches = stretches.mapInArrow(solve, f"{fields}, {ways}")
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long")
    whole = solved_stretches.groupBy("conv_id").agg(
        gaps.alias("gaps"),
        *(F.sum(c).alias(c) for c in sums[:-1]),
        F.min("first").alias("first"),
        F.sort_array(F.collect_list(F.struct("first", "codes", "ways"))).alias("parts"),
    )
    lean = whole.select("conv_id", "gaps", *sums[:-1], "first", F.array_join("parts.codes", "").alias("codes"), F.col("parts.ways").alias("ways"))

    def join(batches):
        for batch in batches:
            found = []
            for parts in batch.column("ways").to_pylist():
                edges = [{begin: [(w["last"], w["cost"], w["audit"]) for w in part if w["begin"] == begin] for begin in AFTER} for part in parts]
                found.append(joined(edges))
            costs, audits = zip(*found) if found else ((), ())
            kept = batch.select([name for name in batch.schema.names if name != "ways"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string())], [*kept.schema.names, "cost", "audit"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lean.schema.fields if f.name != "ways")
    return lean.mapInArrow(join, f"{fields}, cost long, audit string")


def repaired(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, place (from 1), role and text.

    ``rows`` and ``plans`` come from ``checked`` and ``planned``.  Inserted
    turns have empty texts.
    """

    def steps(batches):
        def batch_of(held):
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), kinds)], names)

        names = ["conv_id", "place", "source", "speaker"]
        for batch in batches:
            kinds, held = [batch.column("conv_id").type, pa.int64(), pa.int64(), pa.string()], []
            for row in batch.to_pylist():
                for place, step in enumerate(steps_of(row["audit"], row["codes"], row["first"]), 1):
                    held.append((row["conv_id"], place, *step))
                    if len(held) == 10_000:
                        yield batch_of(held)
                        held = []
            if held:
                yield batch_of(held)

    kind = plans.schema["conv_id"].dataType.simpleString()
    moves = plans.select("conv_id", "audit", "codes", "first").mapInArrow(steps, f"conv_id {kind}, place long, source long, speaker string")
    texts = rows.select(F.col("number").alias("source"), "role", "text")
    return moves.join(texts, "source", "left").select(
        "conv_id", "place", F.coalesce("speaker", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def digested(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines: conv_id, sha256.

    Turns stream through in order, so a conversation is never held as a whole.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        current, digest, out, arrow = None, None, [], None
        for batch in batches:
            arrow = batch.column("conv_id").type
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 1:
                    if digest:
                        out.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in out], arrow), pa.array([d for _, d in out])], ["conv_id", "sha256"])
                out = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], arrow), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return ordered.select("conv_id", "place", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the result.

    See ``checked`` for the order of turns and what nulls mean, and ``planned``
    for the columns; ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines, of nothing if no turn stays.
    """
    rows = stored(checked(turns), "turn_repair")
    plans = stored(planned(rows), "turn_repair")
    digests = digested(repaired(rows, plans)).withColumnRenamed("conv_id", "_id")
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        *columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
