"""Chat formatting of records in many layouts.

The field paths of a record are hashed to a fingerprint.  Each known
fingerprint selects a declarative mapping to canonical turns (role, text),
which a template then writes out with a loss mask.  All steps are DataFrame
expressions; a new layout is one more entry in ``LAYOUTS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layout name: an example record, and SQL over the parsed record ``v`` that
# gives its turns as an array of (role, text).
LAYOUTS = {
    "messages": (
        '{"messages": [{"role": "", "content": ""}]}',
        "transform(variant_get(v, '$.messages', 'array<struct<role string, content string>>'), "
        "m -> named_struct('role', m.role, 'text', m.content))",
    ),
    "shared conversation": (
        '{"conversations": [{"from": "", "value": ""}]}',
        "transform(variant_get(v, '$.conversations', 'array<struct<`from` string, value string>>'), "
        "m -> named_struct('role', case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end, "
        "'text', m.value))",
    ),
    "prompt": (
        '{"prompt": "", "completion": ""}',
        "array(named_struct('role', 'user', 'text', variant_get(v, '$.prompt', 'string')), "
        "named_struct('role', 'assistant', 'text', variant_get(v, '$.completion', 'string')))",
    ),
    "instruction": (
        '{"system": "", "instruction": "", "output": ""}',
        "array(named_struct('role', 'system', 'text', variant_get(v, '$.system', 'string')), "
        "named_struct('role', 'user', 'text', variant_get(v, '$.instruction', 'string')), "
        "named_struct('role', 'assistant', 'text', variant_get(v, '$.output', 'string')))",
    ),
}
START, END = "<|im_start|>", "<|im_end|>"
LINE_BREAK = "<|line|>"  # in a role, which ends at its line break


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a parsed record, without value types."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([^)]*\))?|(?<=ARRAY<)(?!OBJECT|ARRAY)[A-Z]+", "")
    return F.xxhash64(paths)


def escaped(text: Column) -> Column:
    """The text with a backslash put into each ``<|``; ``unescaped`` takes it out."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted(records: DataFrame, record: str = "record") -> DataFrame:
    """Adds ``layout``, ``segments`` and ``formatted`` to records in JSON.

    ``segments`` is the formatted text in pieces (text, learn); ``learn``
    marks the assistants' texts, the only ones that count for the loss.
    ``formatted`` is all pieces joined.  Null roles and texts are empty.  A
    record that is null, not JSON or in an unknown layout gets nulls in all
    three columns, so that it can be set aside.  Input columns of these names
    are replaced.
    """
    rows = records.drop("layout", "segments", "formatted").withColumn("v", F.try_parse_json(record))
    rows = rows.withColumn("_print", fingerprint(F.col("v")))
    layout, turns = F, F
    for name, (example, mapping) in LAYOUTS.items():
        known = F.col("_print") == fingerprint(F.parse_json(F.lit(example)))
        layout, turns = layout.when(known, name), turns.when(known, F.expr(mapping))

    def pieces(turn: Column) -> Column:
        role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(LINE_BREAK))
        piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
        return F.array(
            piece(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
            piece(escaped(turn["text"]), F.coalesce(turn["role"] == "assistant", F.lit(False))),
            piece(F.lit(END + "\n"), F.lit(False)),
        )

    return (
        rows.withColumn("layout", layout)
        .withColumn("_turns", turns)
        .withColumn("segments", F.flatten(F.transform("_turns", pieces)))
        .withColumn("formatted", F.array_join("segments.text", ""))
        .drop("v", "_print", "_turns")
    )


def turns_of(formatted: Column) -> Column:
    """The turns (role, text) read back from a formatted text."""
    parts = F.filter(F.split(formatted, START.replace("|", r"\|")), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.regexp_extract(part, r"(?s)^[^\n]*\n(.*)" + END.replace("|", r"\|") + r"\n$", 1)
        return F.struct(unescaped(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(parts, turn)


def digests(formatted: DataFrame) -> DataFrame:
    """What a formatted table holds, read back from it: turns and learnt text.

    Keeps conv_id and adds n_turns, turns_sha256 (role, line break, text and
    line break of every turn), loss_chars, loss_sha256 (all text under the
    loss mask) and formatted_chars.
    """
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescaped(s["text"])), "")
    read = formatted.select(
        "conv_id", turns_of(F.col("formatted")).alias("turns"), learnt.alias("learnt"), F.char_length("formatted").cast("long").alias("formatted_chars")
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
