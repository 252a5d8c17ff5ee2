"""Token ids in length-delimited binary files, with an offset index.

A record is

    length of the body    8 bytes, little-endian
    checksum of length    4 bytes
    body                  1 byte id width, 1 byte "has a doc_id", doc_id (8 bytes), ids
    checksum of body      4 bytes
    line break            1 byte

Checksums are CRC-32, rotated and offset ("masked") so that data which itself
holds checksums stays safe.  Spark's own writers and readers move the files,
so any storage works and a lost task leaves no partial output.  Files sort by
name in the order of the table.
"""

from __future__ import annotations

import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.llm.frames import stored

RECORDS_PER_FILE = 5000
KNOWN_PIECES = 1_000_000
_HEAD = struct.Struct("<QI")
_BODY = struct.Struct("<BBq")
_CHECK = struct.Struct("<I")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record without its line break; ``ids`` are little-endian, ``width`` bytes each."""
    body = _BODY.pack(width, doc_id is not None, doc_id or 0) + ids
    length = struct.pack("<Q", len(body))
    return length + _CHECK.pack(masked_checksum(length)) + body + _CHECK.pack(masked_checksum(body))


def unframed(data: bytes):
    """The records in a file: (offset, bytes, doc_id, ids as unsigned 32-bit integers)."""
    at = 0
    while at < len(data):
        length, check = _HEAD.unpack_from(data, at)
        if check != masked_checksum(data[at : at + 8]):
            raise ValueError(f"damaged record length at byte {at}")
        body = data[at + 12 : at + 12 + length]
        if _CHECK.unpack_from(data, at + 12 + length)[0] != masked_checksum(body):
            raise ValueError(f"damaged record at byte {at}")
        width, known, doc_id = _BODY.unpack_from(body)
        ids = np.frombuffer(body, f"<u{width}", offset=_BODY.size).astype("<u4")
        yield at, length + 17, doc_id if known else None, ids
        at += length + 17


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece once.

    The tokenizer never joins a space and the visible character after it to
    what stands before, so a text can be cut there.  Pieces are kept with
    their ids, and forgotten all at once when they get too many.
    """

    def __init__(self, tokenizer_json: str, width: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = f"<u{width}"
        self.cut = re.compile(r" (?=\S)").split
        self.space = re.compile(r"\s").search
        self.known: dict[str, bytes] = {}
        self.ends = {end: self.encoded(end) for end in ",."}
        # Byte-level vocabularies write the space before a word as this letter.
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def learn(self, pieces: list[str]) -> None:
        """Encodes pieces that follow a space, those without white space all in one text."""
        plain = [p for p in pieces if p.isalnum() or not self.space(p)]
        if plain:
            joined = " " + " ".join(plain)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.kind)
            starts, packed, size = np.flatnonzero(self.begins[ids]), ids.tobytes(), ids.itemsize
            if len(starts) == len(plain):
                cuts = [*(starts * size).tolist(), len(packed)]
                self.known.update(zip(plain, [packed[low:high] for low, high in zip(cuts, cuts[1:])]))
        for piece in pieces:
            if piece not in self.known:
                self.known[piece] = self.encoded(" " + piece)

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        cut, known = [self.cut(text) for text in texts], self.known
        firsts = [pieces.pop(0) for pieces in cut]
        new = {piece for piece in set().union(*cut) if piece not in known}
        # A comma or full stop after letters is a token of its own.
        words = {piece: piece[:-1] for piece in new if piece[-1] in ",." and piece[:-1].isalpha()}
        self.learn([p for p in {*(new - words.keys()), *words.values()} if p not in known])
        for piece, word in words.items():
            known[piece] = known[word] + self.ends[piece[-1]]
        return [self.encoded(first) + b"".join(map(known.__getitem__, rest)) for first, rest in zip(firsts, cut)]


_encoders: dict[tuple[int, int], PieceEncoder] = {}


def _encoder(tokenizer_json: str, width: int) -> PieceEncoder:
    """The worker's encoder; it outlives a task, so later tasks find its pieces."""
    key = zlib.crc32(tokenizer_json.encode()), width
    if key not in _encoders:
        _encoders[key] = PieceEncoder(tokenizer_json, width)
    return _encoders[key]


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, largest_id: int = 65535) -> None:
    """Encodes every text, appends ``end_id`` and writes records in doc_id order.

    Null doc_ids come first; rows with one doc_id are ordered by a hash of
    their text.  A null text is empty.  ``largest_id`` decides whether an id
    takes two bytes or four.
    """
    width = 2 if largest_id < 65536 else 4
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file, a few MB
    end = int(end_id).to_bytes(width, "little")
    ordered = docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))

    def records(batches):
        encode = _encoder(shared.value, width)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500).to_pydict()
                ids = encode([text or "" for text in part["text"]])
                rows = [framed(doc_id, own + end, width) for doc_id, own in zip(part["doc_id"], ids)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    (
        ordered.mapInArrow(records, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


def _read(spark: SparkSession, folder: str, columns: str, row) -> DataFrame:
    """``row(file, offset, bytes, doc_id, ids, start)`` of every record, in ``columns``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    names = [column.split()[0] for column in columns.split(", ")]

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                file, rows, start = path.as_py().rsplit("/", 1)[1], [], 0
                for offset, size, doc_id, ids in unframed(content.as_py()):
                    rows.append(row(file, offset, size, doc_id, ids, start))
                    start += len(ids)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                        rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(column.split()[0], kinds[column.split()[1]]) for column in columns.split(", ")])
    return files.select("path", "content").mapInArrow(run, columns)


def write_index(spark: SparkSession, folder: str, index: str) -> None:
    """Writes where each record lies: file, offset, bytes, doc_id, n_tokens.

    A reader that wants records in random order shuffles this small table and
    seeks to the offsets.
    """
    _read(
        spark,
        folder,
        "file string, offset long, bytes long, doc_id long, n_tokens long",
        lambda file, offset, size, doc_id, ids, start: (file, offset, size, doc_id, len(ids)),
    ).write.parquet(index)


def read_tokens(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """The records of all files: doc_id, start and ids.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` is the
    number of ids in all records before.  Checksums are verified.
    """
    part, piece = (F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)"))
    order = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spark.read.parquet(index)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n"))
        .select("file", part.alias("part"), piece.alias("piece"), "n")
        .select("file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("file_start"))
    )
    starts = stored(starts, "token_records")  # a row for each file, so the join need not move the ids
    records = _read(
        spark,
        folder,
        "file string, doc_id long, start long, ids binary",
        lambda file, offset, size, doc_id, ids, start: (file, doc_id, start, ids.tobytes()),
    )
    return records.join(starts, "file").select("doc_id", (F.col("file_start") + F.col("start")).alias("start"), "ids")
