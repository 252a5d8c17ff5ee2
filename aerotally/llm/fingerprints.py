"""Document fingerprints that tell how much of a text has changed.

A text is cut into passages, and each passage's digest is added to a few cells
of a small table (an invertible Bloom lookup table).  Subtracting the tables
of two versions cancels all passages that both have.  A cell left with a
single digest gives it away; taking that digest out of its other cells lays
bare further ones, until the digests of all changed passages are known.  When
too many have changed for the size of the tables, larger ones are compared.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PASSAGE = 24  # a longer sentence is cut after so many characters, so an edit leaves the rest alone
CELLS = 12  # of a fingerprint: enough for a handful of changed passages
PLACES = 3  # cells that hold a digest; also how much tables grow when a comparison fails
MOST_CELLS = 64  # for each passage
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+|[^.!?\n]+")
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9), np.uint64(0x27D4EB2F165667C5))


def passages(text: str) -> Iterable[str]:
    """Sentences and lines of a text, long ones in pieces; together they are the text."""
    for sentence in SENTENCE.findall(text):
        if len(sentence) <= PASSAGE:
            yield sentence
        else:
            yield from (sentence[low : low + PASSAGE] for low in range(0, len(sentence), PASSAGE))


def digests(text: str) -> np.ndarray:
    """A digest for each passage; the second copy of a passage has another one than the first."""
    seen: dict[str, int] = {}
    found = []
    for passage in passages(text):
        seen[passage] = copy = seen.get(passage, 0) + 1
        found.append(xxhash.xxh3_64_intdigest(passage, copy))
    return np.array(found, np.uint64)


def _mixed(keys: np.ndarray, by: np.uint64) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * by
    return keys ^ (keys >> np.uint64(29))


class Tables:
    """Tables of (count, sum of digests, sum of their checks), one after the other.

    Many small tables are worked on at once, as each step costs more than its
    few numbers.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.starts = np.cumsum(cells) - cells
        self.count = np.zeros(cells.sum(), np.int64)
        self.keys = np.zeros(len(self.count), np.uint64)
        self.checks = np.zeros(len(self.count), np.uint64)

    def add(self, keys: np.ndarray, tables: np.ndarray, times: np.ndarray) -> None:
        """Adds each digest to its table, once or (with -1) takes it out."""
        part = (self.cells // PLACES)[tables]
        places = [
            self.starts[tables] + place * part + (_mixed(keys, MIX[place]) % part.view(np.uint64)).view(np.int64) for place in range(PLACES)
        ]
        at, factor = np.concatenate(places), times.astype(np.uint64)
        np.add.at(self.count, at, np.tile(times, PLACES))
        np.add.at(self.keys, at, np.tile(keys * factor, PLACES))
        np.add.at(self.checks, at, np.tile(_mixed(keys, MIX[PLACES]) * factor, PLACES))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Takes out all digests that can be told: digests, their tables and signs."""
        table_of = np.repeat(np.arange(len(self.cells)), self.cells)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            signs, tables = self.count[at], table_of[at]
            keys = self.keys[at] * signs.astype(np.uint64)
            alone = np.flatnonzero(_mixed(keys, MIX[PLACES]) * signs.astype(np.uint64) == self.checks[at])
            if not len(alone):
                return tuple(map(np.concatenate, zip(*found)))
            # A digest can be alone in more than one of its cells.
            alone = alone[np.lexsort((keys[alone], tables[alone]))]
            new = np.ones(len(alone), bool)
            new[1:] = (keys[alone[1:]] != keys[alone[:-1]]) | (tables[alone[1:]] != tables[alone[:-1]])
            told = keys[alone[new]], tables[alone[new]], signs[alone[new]]
            self.add(told[0], told[1], -told[2])
            found.append(told)


def _flat(lists: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All digests in one array, and the number of the list each is from."""
    return np.concatenate([np.zeros(0, np.uint64), *lists]), np.repeat(np.arange(len(lists)), [len(one) for one in lists])


def changes(ones: Sequence[np.ndarray], others: Sequence[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of digest lists, the digests that only the first has and those that only the second has."""
    told: list = [None] * len(ones)
    todo, cells = np.arange(len(ones)), np.full(len(ones), CELLS)
    while len(todo):
        tables = Tables(cells)
        for side, sign in ((ones, 1), (others, -1)):
            keys, owners = _flat([side[pair] for pair in todo])
            tables.add(keys, owners, np.full(len(keys), sign))
        # Changes fall into cells at random, so the spread of the counts tells about how many there are.
        total = tables.sums(tables.count)
        about = np.maximum(np.abs(total), tables.sums(tables.count**2) - total**2 // cells) // PLACES
        keys, owners, signs = tables.peel()
        failed = tables.sums((tables.count != 0) | (tables.keys != 0)) > 0
        order = np.argsort(owners, kind="stable")
        ends = np.cumsum(np.bincount(owners, minlength=len(todo)))[:-1]
        for pair, own, sign, again in zip(todo, np.split(keys[order], ends), np.split(signs[order], ends), failed):
            if not again:
                told[pair] = own[sign > 0], own[sign < 0]
            elif cells.max() > MOST_CELLS * (len(ones[pair]) + len(others[pair]) + CELLS):
                # Only digests that clash in all their bits get here.
                told[pair] = np.setdiff1d(ones[pair], others[pair]), np.setdiff1d(others[pair], ones[pair])
        open_still = np.array([told[pair] is None for pair in todo], bool)
        todo, cells = todo[open_still], PLACES * np.maximum(cells, about)[open_still]
    return told


def fingerprints(texts: Sequence[str], keys: Sequence[np.ndarray]) -> list[str]:
    """The table of each text's digests in base 64, after a digest of the whole text.

    Equal texts have equal fingerprints.  The digest tells texts apart that
    hold the same passages in another order.
    """
    tables = Tables(np.full(len(texts), CELLS))
    all_keys, owners = _flat(keys)
    tables.add(all_keys, owners, np.ones(len(all_keys), np.int64))
    parts = [part.reshape(-1, CELLS) for part in (tables.count.astype("<i4"), tables.keys, tables.checks.astype("<u4"))]
    return [
        base64.b64encode(xxhash.xxh3_64_digest(text) + b"".join(part[i].tobytes() for part in parts)).decode() for i, text in enumerate(texts)
    ]


def likeness(ones: Sequence[np.ndarray], others: Sequence[np.ndarray]) -> list[float]:
    """The share of passages that each pair of texts has in common, from 0 to 1; empty texts are alike."""
    totals = [len(one) + len(other) for one, other in zip(ones, others)]
    return [1 - sum(map(len, changed)) / total if total else 1.0 for changed, total in zip(changes(ones, others), totals)]


def compared(rows: DataFrame, versions: Mapping[str, str], *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``rows``, and how like its versions each text is.

    ``versions`` maps names to the columns that hold other versions of the
    text.  Adds ``fingerprint``, and for each name ``<name>_fingerprint`` and
    ``near_<name>``, the share of passages in common.  A null text is empty.
    """
    columns = [text, *versions.values()]
    held = rows.select(*keep, *(rows[column].alias(f"_text_{i}") for i, column in enumerate(columns)))
    new = [T.StructField("fingerprint", T.StringType())]
    for name in versions:
        new += [T.StructField(f"{name}_fingerprint", T.StringType()), T.StructField(f"near_{name}", T.DoubleType())]
    schema = T.StructType([*held.schema.fields[: len(keep)], *new])
    kinds = [to_arrow_type(field.dataType) for field in new]

    def answers(texts: list[list[str]]):
        own, *others = keys = [list(map(digests, column)) for column in texts]
        near = likeness(own * len(others), [one for other in others for one in other]) if others else []
        shown = [fingerprints(*side) for side in zip(texts, keys)]
        yield shown[0]
        for i, column in enumerate(shown[1:]):
            yield column
            yield near[i * len(own) : (i + 1) * len(own)]

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 250):
                part = batch.slice(low, 250)
                found = answers([[text or "" for text in column.to_pylist()] for column in part.columns[len(keep) :]])
                new_columns = [pa.array(column, kind) for column, kind in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *new_columns], schema.names)

    return held.mapInArrow(run, schema)
