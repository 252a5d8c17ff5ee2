"""Near duplicates by weighted Jaccard similarity over multisets of word shingles.

BagMinHash signs a multiset with the first points of Poisson processes: each
shingle has one process for each range of multiplicities (0-1, 1-2, 2-4, 4-8
and so on), whose points fall on random components of the signature, and only
points below a document's multiplicity count.  Two documents agree in a
component with a probability of exactly their weighted Jaccard similarity.
Points come in order of time, so a document stops once no later point can
matter.

Signatures are cut into bands.  Documents that share a band are compared with
one of them, the band's centre, by the overlap of their multisets.  Where a
band still holds several classes after that, the members outside its largest
class are compared with a few more of its members, and what then remains
outside with the members of other classes that share rare shingles with it.
Similar texts always share some of their rarest shingles, so no similar pair
that shares a band is left out, while neither a large class nor a passage that
many documents quote is expanded into pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.frames import stored
from aerotally.operators.graph import connected_components

SHINGLE = 5
SIMILAR = 0.8
BANDS, BAND_ROWS = 24, 6
COMPONENTS = BANDS * BAND_ROWS
CHUNK_BYTES = 2_000_000
MORE_CENTRES = 8
# Bits of the filter in texts_of; it is sent to tasks as up to 524,288 rows.
FILTER_BITS = 1 << 25

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 2**64)
_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _U(_ODD))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash of every word of all texts, in order."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    first, end = edges[::2], edges[1::2]
    # The hash of a stretch is a difference of prefix sums, moved to the origin.
    sums = np.concatenate([[_U(0)], np.cumsum(_BYTES[data] * _powers(_ODD, len(data)), dtype=np.uint64)])
    hashes = mixed((sums[end] - sums[first]) * _powers(_INVERSE, len(data))[first])
    starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    return np.searchsorted(starts, first, side="right") - 1, hashes


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multisets of five-word shingles: text number, shingle and multiplicity.

    A text of under five words has one shingle, all of it; one without words has none.
    """
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text, words = word_hashes(texts)
    counts = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(counts)
    place = np.arange(len(words))
    begins = (place + SHINGLE <= ends[text]) | (place == ends[text] - counts[text]) if len(words) else place.astype(bool)
    place, text = place[begins], text[begins]
    found = np.zeros(len(place), np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    for i in range(SHINGLE):
        found = mixed(found + _U(_ODD)) + np.where(place + i < ends[text], padded[place + i], _U(i))
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (found[1:] != found[:-1])])) if len(text) else place
    return text[new], found[new], np.diff(np.concatenate([new, [len(text)]]))


def _chance(x: np.ndarray) -> np.ndarray:
    """A number above 0 and up to 1 for each hash."""
    return ((x >> _U(11)) + _U(1)).astype(np.float64) * 2.0**-53


def signatures(texts: list[bytes], components: int = COMPONENTS) -> np.ndarray:
    """One row of ``components`` numbers for each text; infinite without words."""
    least = np.full((len(texts), components), np.inf)
    text, shingle, times = shingles(texts)
    parts, low, level = [], 0, 0
    while len(text):
        # Multiplicities from low to low + width have a process of their own.
        width = max(1, low)
        parts.append((text, mixed(shingle + _U((level * 2 + 1) * _ODD % 2**64)), np.full(len(text), float(width)), np.minimum(times - low, width) / width))
        low, level = low + width, level + 1
        more = times > low
        text, shingle, times = text[more], shingle[more], times[more]
    if not parts:
        return least
    text, seed, width, covered = map(np.concatenate, zip(*parts))
    clock, turn, points = np.zeros(len(text)), 0, 1
    while len(text):
        steps = (np.arange(turn, turn + points, dtype=np.uint64) + _U(1)) * _U(_ODD)
        draw = mixed(seed[:, None] + steps)
        time = clock[:, None] + np.cumsum(-np.log(_chance(draw)) / width[:, None], 1)
        where = mixed(draw + _U(1))
        counted = (_chance(mixed(draw + _U(2))) <= covered[:, None]) if (covered < 1).any() else np.ones(draw.shape, bool)
        slot = text[:, None] * components + ((where >> _U(32)) % _U(components)).astype(np.int64)
        np.minimum.at(least.reshape(-1), slot[counted], time[counted])
        clock = time[:, -1]
        going = clock < least.max(1)[text]
        text, seed, width, covered, clock = text[going], seed[going], width[going], covered[going], clock[going]
        turn, points = turn + points, min(2 * points, 64)
    return least


def band_keys(texts: list[bytes]) -> list[list[int] | None]:
    """A key for each band of each text's signature; None without words."""
    least = signatures(texts)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(texts), 0)
    values = least.view(np.uint64).reshape(len(texts), BANDS, BAND_ROWS)
    for i in range(BAND_ROWS):
        keys = mixed(keys * _U(_ODD) + values[:, :, i])
    known = np.isfinite(least[:, 0])
    return [row if there else None for row, there in zip(keys.view(np.int64).tolist(), known)]


def similarities(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts; 0 without words."""
    text, shingle, times = shingles([t for pair in zip(left, right) for t in pair])
    pair = text // 2
    order = np.lexsort((shingle, pair))
    pair, shingle, times = pair[order], shingle[order], times[order]
    same = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
    shared = np.bincount(pair[same], np.minimum(times[same], times[same + 1]), len(left))
    total = np.bincount(pair, times, len(left))
    return shared / np.maximum(total - shared, 1)


def _chunks(columns: list[list], texts: int):
    """Rows in stretches of about CHUNK_BYTES of text; the last ``texts`` columns hold it."""
    begin, size = 0, 0
    for i, row in enumerate(zip(*columns[-texts:])):
        size += sum(map(len, row))
        if size >= CHUNK_BYTES or i - begin >= 2000:
            yield [c[begin : i + 1] for c in columns]
            begin, size = i + 1, 0
    if begin < len(columns[0]):
        yield [c[begin:] for c in columns]


def _encoded(column: pa.Array) -> list[bytes]:
    return column.cast(pa.binary()).to_pylist()


def signed(nodes: DataFrame) -> DataFrame:
    """(node, key) for each band of each text of ``nodes`` (node, text).

    A task signs copies of a text once; those of different tasks repeat their rows.
    """

    def run(batches):
        seen = set()
        for batch in batches:
            for node, text in _chunks([batch.column("node").to_pylist(), _encoded(batch.column("text"))], 1):
                new = {n: t for n, t in zip(node, text) if n not in seen}
                seen.update(new)
                yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.binary()), pa.array(band_keys(list(new.values())), pa.list_(pa.int64()))], ["node", "keys"])

    return nodes.select("node", "text").mapInArrow(run, "node binary, keys array<long>").select("node", F.explode("keys").alias("key"))


def shingled(nodes: DataFrame) -> DataFrame:
    """(node, size, shingle) for each shingle of each text of ``nodes`` (node, text).

    Later occurrences of a shingle in its text count as other shingles, so that
    the overlap of two sets is that of the multisets; ``size`` counts them all.
    """

    def run(batches):
        for batch in batches:
            for node, text in _chunks([batch.column("node").to_pylist(), _encoded(batch.column("text"))], 1):
                owner, shingle, times = shingles(text)
                first = np.repeat(np.cumsum(times) - times, times)
                again = (np.arange(len(first)) - first).astype(np.uint64)
                each = mixed(np.repeat(shingle, times) + again * _U(_ODD)).view(np.int64)
                sizes = np.bincount(np.repeat(owner, times), minlength=len(text))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(each))
                yield pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), pa.array(sizes, pa.int64()), lists], ["node", "size", "shingles"])

    found = nodes.select("node", "text").mapInArrow(run, "node binary, size long, shingles array<long>")
    return found.select("node", "size", F.explode("shingles").alias("shingle"))


def texts_of(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of ``members`` (node, each once), found in ``nodes`` (node, text).

    All tasks get a bitmap of the members' hashes, so nearly all other texts stay
    where they are instead of moving to the join.  The bitmap has a fixed size:
    with very many members more texts move, and the join still picks the right ones.
    """
    bit = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    word, flag = F.shiftright(bit, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    bitmap = members.groupBy(word.alias("word")).agg(F.bit_or(flag).alias("flags"))
    likely = nodes.withColumn("word", word).join(F.broadcast(bitmap), "word").where(F.col("flags").bitwiseAND(flag) != 0)
    # A semi join would be moved below the bitmap, where it meets all texts.
    return likely.groupBy("node").agg(F.min("text").alias("text")).join(members, "node")


def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (src, dst) with the similarity of their ``texts`` (node, text, each once)."""

    def run(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("src", "dst")] + [_encoded(batch.column(c)) for c in ("left", "right")]
            for src, dst, left, right in _chunks(columns, 2):
                nodes = [pa.array(c, pa.binary()) for c in (src, dst)]
                yield pa.RecordBatch.from_arrays([*nodes, pa.array(similarities(left, right))], ["src", "dst", "similarity"])

    both = pairs.join(texts.withColumnsRenamed({"node": "dst", "text": "right"}), "dst").join(
        texts.withColumnsRenamed({"node": "src", "text": "left"}), "src"
    )
    return both.select("src", "dst", "left", "right").mapInArrow(run, "src binary, dst binary, similarity double")


def classes(nodes: DataFrame) -> DataFrame:
    """(node, label) of all texts that have a near duplicate of another text.

    Texts with equal labels are linked by a chain of similar pairs.
    """
    band = Window.partitionBy("key")
    bands = signed(nodes).select("key", "node", F.min("node").over(band).alias("centre"), F.max("node").over(band).alias("last"))
    shared = stored(bands.where("centre <> last").select("key", "node", "centre").distinct(), "near_dedup")
    members = stored(shared.select(F.col("node").alias("id")).distinct(), "near_dedup")
    # Only these texts are compared, so they are looked up once.
    texts = stored(texts_of(members.withColumnRenamed("id", "node"), nodes), "near_dedup")
    to_centre = shared.where("node <> centre").select(F.col("node").alias("src"), F.col("centre").alias("dst")).distinct()
    links = stored(compared(stored(to_centre, "near_dedup"), texts).where(F.col("similarity") >= SIMILAR).select("src", "dst"), "near_dedup")
    labels = stored(connected_components(members, links), "near_dedup")
    # Some texts miss a band's centre and still belong to its largest class.  A
    # few more members of that class find most of them at a linear cost.
    held = _several_classes(shared, labels)
    picks = [F.min(F.struct(F.xxhash64(F.lit(i), "node").alias("order"), "node"))["node"] for i in range(MORE_CENTRES)]
    centres = held.where("label = largest").groupBy("key").agg(F.array_sort(F.array_distinct(F.array(*picks))).alias("centres"))
    outside = held.where("label <> largest").select("key", F.col("node").alias("src"))
    # Texts often share several bands with the same members.
    picked = outside.join(centres, "key").select("src", "centres").distinct().select("src", F.explode("centres").alias("dst"))
    labels, links = _joined(picked, texts, members, links, labels)
    # What is still outside is compared with the members of other classes that
    # share enough of their rare shingles.
    held = _several_classes(shared, labels).select("node", "label").distinct()
    labels, _ = _joined(_sharing_rare_shingles(held, texts), texts, members, links, labels)
    return labels.select(F.col("id").alias("node"), "label")


def _several_classes(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """The members (key, node, label, largest) of bands that hold several classes.

    Centres are left out, as they have been compared with all others.
    """
    labelled = shared.join(labels, shared.node == labels.id).select("key", "node", "centre", "label")
    sizes = labelled.groupBy("key", "label").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "label"))["label"].alias("largest"), F.count("*").alias("classes"))
    held = labelled.join(largest.where("classes > 1").select("key", "largest"), "key").where("node <> centre")
    return stored(held.select("key", "node", "label", "largest"), "near_dedup")


def _sharing_rare_shingles(held: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (src, dst) of ``held`` (node, label) in different classes that can be similar.

    Each text lists its shingles from rare to common.  The first one that two
    texts share leaves them at most the rest of their lists in common, which
    rules out most pairs; similar texts meet in the first fifth of their lists.
    """
    lists = stored(shingled(texts.join(held, "node", "left_semi")), "near_dedup")
    # Shingles of a single text stand first in its list and meet no other text.
    ranked = lists.join(lists.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shingle")
    # What is left of the list, this shingle included: its place from the end.
    left = ranked.withColumn("rest", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle"))))
    rare = stored(left.where(F.col("rest") >= SIMILAR * F.col("size") - 1e-6).join(held, "node"), "near_dedup")
    sizes = rare.groupBy("shingle", "label").count()
    several = sizes.groupBy("shingle").agg(F.max(F.struct("count", "label"))["label"].alias("largest"), F.count("*").alias("classes"))
    rare = rare.join(several.where("classes > 1").select("shingle", "largest"), "shingle")
    outside = rare.where("label <> largest").select("shingle", F.col("node").alias("src"), F.col("label").alias("own"), F.col("size").alias("own_size"), F.col("rest").alias("own_rest"))
    others = rare.select("shingle", F.col("node").alias("dst"), "label", "largest", "size", "rest")
    crossing = (F.col("own") != F.col("label")) & ((F.col("label") == F.col("largest")) | (F.col("src") < F.col("dst")))
    # Similar multisets share at least this much of their total size.
    enough = F.least("own_rest", "rest") >= SIMILAR / (1 + SIMILAR) * (F.col("own_size") + F.col("size")) - 1e-6
    return outside.join(others, "shingle").where(crossing & enough).select("src", "dst")


def _joined(pairs: DataFrame, texts: DataFrame, members: DataFrame, links: DataFrame, labels: DataFrame):
    """Labels and links after comparing ``pairs`` (src, dst) as well."""
    pairs = stored(pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "near_dedup")
    if pairs.isEmpty():
        return labels, links
    more = stored(compared(pairs, texts), "near_dedup").where(F.col("similarity") >= SIMILAR).select("src", "dst")
    if more.isEmpty():
        return labels, links
    links = links.unionByName(more)
    return stored(connected_components(members, links), "near_dedup"), links


def near_copies(docs: DataFrame) -> DataFrame:
    """One row for each document with its class of near duplicates.

    Two texts are near duplicates if their multisets of five-word shingles are
    at least 0.8 similar; words are as written.  Returns doc_id, class_id (the
    smallest doc_id of the class), class_size and ``kept`` (one row of each
    class).  Null and empty texts are copies of each other only if equal; a
    null doc_id is never a class_id unless the class has no other.
    """
    rows, found = _labelled(docs)
    return rows.join(found, "label").select("doc_id", "class_id", "class_size", _stays().alias("kept"))


def _node():
    """What tells texts apart: the MD5 of the text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def _stays():
    return F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("node") == F.col("class_node")) & (F.col("copy") == 1)


def _labelled(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = docs.select(_node().alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    labels = stored(classes(nodes), "near_dedup")
    counted = docs.select("doc_id", _node().alias("node")).groupBy("doc_id", "node").agg(F.count("*").alias("copies"))
    rows = stored(counted.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "near_dedup")
    first = F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "node"))
    found = (
        rows.groupBy("label")
        .agg(first.alias("first"), F.sum("copies").alias("class_size"))
        .select("label", F.col("first.doc_id").alias("class_id"), F.col("first.node").alias("class_node"), "class_size")
    )
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))), found


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each class of near duplicates, all columns kept."""
    rows, found = _labelled(docs)
    kept = stored(rows.join(found, "label").where(_stays()).select(F.col("doc_id").alias("_kept"), F.col("node").alias("_text"), "copies"), "near_dedup")
    named = docs.withColumn("_node", _node())
    same = named["doc_id"].eqNullSafe(kept["_kept"]) & (named["_node"] == kept["_text"])
    single = named.join(kept.where("copies = 1"), same, "left_semi")
    repeated = named.join(kept.where("copies > 1"), same, "left_semi").dropDuplicates(["doc_id", "_node"])
    return single.unionByName(repeated).select(*docs.columns)
