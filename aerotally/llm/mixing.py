"""Mixing sources to target weights.

Each source is one long run of words, cut into blocks of one length.  A
source's target fixes how many of its blocks the mix takes, the last of them in
part.  A splitting tree deals these
quotas out to the output shards: at every node the blocks of the left half are
drawn from the node's quotas by the multivariate hypergeometric law, as if all
blocks had been shuffled.  Every shard then takes the next blocks of each
source's own permutation, so no block is taken twice in one pass over its
source, and orders them by a hash.

All steps are DataFrame expressions.  The tree holds one row for each node
with the quotas of its sources; sources must be few enough to list in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.frames import WORD, let, stored

PERMUTING_ROUNDS = 24


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``number`` and ``target`` to ``sources`` (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source;
    what is over goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("number", rank.cast("long"))
    weighed = ranked.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # In order of cap by weight, sources fill up one after the other.  "level"
    # is the share of one unit of weight once all before it are full.
    filling = everything.orderBy(F.col("cap") / F.col("weight"), "number")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    levelled = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    ).withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    first_open = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levelled.withColumn(
        "target", F.when(F.col("full"), F.col("cap")).otherwise(first_open * F.col("weight"))
    ).drop("weight", "cap", "level", "full")


def hypergeometric(total: str, marked: str, drawn: str, chance: str) -> str:
    """SQL: how many of ``drawn`` items out of ``total`` are among the ``marked`` ones.

    The quantile of the hypergeometric law at ``chance``.  Weights are built
    by the ratio of neighbouring terms, over twelve standard deviations around
    the mean; what lies outside is below double precision.
    """
    mean = f"(1D * {drawn} * {marked} / {total})"
    reach = f"ceil(12 * sqrt({mean} * (1 - {marked} / {total}) * ({total} - {drawn}) / greatest({total} - 1, 1))) + 8"
    low = f"cast(greatest(0, {drawn} + {marked} - {total}, floor({mean}) - r) as bigint)"
    high = f"cast(least({marked}, {drawn}, floor({mean}) + r) as bigint)"
    ratio = f"(1D * ({marked} - k + 1) * ({drawn} - k + 1) / (1D * k * ({total} - {marked} - {drawn} + k)))"
    values = "if(b.high > b.low, sequence(b.low + 1, b.high), cast(array() as array<bigint>))"
    start = "named_struct('term', 1D, 'seen', 1D, 'at', b.low)"
    step = f"named_struct('term', w.term * {ratio}, 'seen', w.seen + w.term * {ratio}, 'at', %s)"
    weight = f"aggregate({values}, {start}, (w, k) -> {step % 'k'}, w -> w.seen * {chance})"
    at = f"aggregate({values}, {start}, (w, k) -> {step % 'if(w.seen <= goal, k, w.at)'}, w -> w.at)"
    within = f"transform(array({weight}), goal -> {at})[0]"
    bounds = f"transform(array({reach}), r -> named_struct('low', {low}, 'high', {high}))"
    return f"if({total} > 0, transform({bounds}, b -> {within})[0], 0L)"


def split_quotas(sources: DataFrame, blocks: int, shards: int, seed: int) -> DataFrame:
    """Deals quotas (number, quota) out to shards: (shard, number, taken).

    A node covers the shards from ``low`` up to ``high``.  Going through its
    sources, the left half draws from each in turn, given what is still open.
    """

    def before(shard: str) -> str:
        """SQL: blocks in the shards before one."""
        return f"floor(1BD * {shard} * {blocks} / {shards})"

    pairs = "array<struct<number:bigint,quota:bigint>>"
    chance = f"shiftrightunsigned(xxhash64({seed}, low, high, q.number), 11) / {2**53}D"
    drawn = hypergeometric("s.total", "q.quota", "s.open", chance)
    taken = "named_struct('number', q.number, 'quota', n)"
    left = F.expr(f"""
        aggregate(
            quotas,
            named_struct('total', cast({before("high")} - {before("low")} as bigint),
                         'open', cast({before("middle")} - {before("low")} as bigint),
                         'left', cast(array() as {pairs})),
            (s, q) -> transform(array({drawn}), n -> named_struct(
                'total', s.total - q.quota, 'open', s.open - n, 'left', concat(s.left, array({taken}))))[0],
            s -> s.left)""")
    halves = F.expr("""
        inline(array(
            named_struct('low', low, 'high', middle, 'quotas', filter(left, q -> q.quota > 0)),
            named_struct('low', middle, 'high', high, 'quotas', filter(
                zip_with(quotas, left, (a, b) -> named_struct('number', a.number, 'quota', a.quota - b.quota)),
                q -> q.quota > 0))))""")
    middle = F.expr("cast(ceil((low + high) / 2) as bigint)")
    nodes = (
        sources.where("quota > 0")
        .agg(F.sort_array(F.collect_list(F.struct("number", "quota"))).alias("quotas"))
        .select(F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high"), "quotas")
    )
    for level in range((shards - 1).bit_length()):
        if level % 6 == 5:  # the tree grows from one row, so spread its branches
            nodes = nodes.repartition(2**level // 4, "low")
        nodes = nodes.withColumn("middle", middle).withColumn("left", left).select(halves).where("high > low")
    return nodes.select(F.col("low").alias("shard"), F.inline("quotas")).withColumnRenamed("quota", "taken")


def permuted_block(place: str, blocks: str, seed: str, back: bool = False) -> Column:
    """The block at ``place`` of a permutation of 0 .. ``blocks`` - 1.

    Every round pairs the numbers up around a random point and swaps a pair or
    not by a hash of its larger number, which permutes ranges of any length.
    ``back`` takes the rounds in reverse, which gives the place of a block.
    """
    turns = f"sequence({PERMUTING_ROUNDS}, 1)" if back else f"sequence(1, {PERMUTING_ROUNDS})"
    partner = f"pmod(pmod(xxhash64({seed}, turn), {blocks}) - at, {blocks})"
    swaps = f"pmod(xxhash64({seed}, turn, greatest(at, other), 'swap'), 2) = 0"
    return F.expr(f"""
        aggregate({turns}, cast({place} as bigint),
                  (at, turn) -> transform(array({partner}), other -> if({swaps}, other, at))[0])""")


def with_quotas(sources: DataFrame, block_words: int, most: float, seed: int) -> DataFrame:
    """Adds ``blocks``, ``quota`` and ``last_words`` to sources with their targets.

    ``quota`` draws give exactly the target, rounded, if only the first
    ``last_words`` words of the last one count.  The last block of a source can
    be short, so its place in the final pass matters.
    """
    size = "greatest(source_size, 1)"
    short_drawn = "if(short_place < {0}, blocks * {1} - source_size, 0)"
    return (
        sources.withColumn("blocks", F.expr(f"cast(ceil(source_size / {block_words}) as bigint)"))
        .withColumn("words", F.expr(f"cast(least(round(coalesce(target, 0D)), floor(source_size * {float(most)}D)) as bigint)"))
        .withColumn("pass", F.expr(f"words div {size}"))
        .withColumn("rest", F.expr(f"words % {size}"))
        .withColumn("short_place", F.when(F.col("blocks") > 0, permuted_block("blocks - 1", "blocks", f"{seed}, number, pass", back=True)))
        .withColumn("draws", F.expr(f"cast(ceil(rest / {block_words}) as bigint)"))
        .withColumn("draws", F.expr(f"draws + if(draws * {block_words} - {short_drawn.format('draws', block_words)} < rest, 1, 0)"))
        .withColumn("last_words", F.expr(f"if(rest > 0, rest - (draws - 1) * {block_words} + {short_drawn.format('draws - 1', block_words)}, {block_words})"))
        .withColumn("quota", F.expr("pass * blocks + draws"))
        .drop("words", "pass", "rest", "short_place", "draws")
    )


KEY = ["_key_1", "_key_2"]


def row_key() -> list[Column]:
    """Two hashes of a row's doc_id, source and text, which also tell nulls apart."""
    return [F.xxhash64("doc_id", "source", "text").alias(KEY[0]), F.xxhash64(F.lit("again"), "text", "source", "doc_id").alias(KEY[1])]


def planned(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 512,
    shard_blocks: int = 2048,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The places of all documents in their sources, and the blocks to take.

    Returns a row for each document with doc_id, ``size``, ``source_size``,
    ``target``, the two numbers of ``_key`` (equal for rows with equal doc_id,
    source and text), ``_number`` (of the source), ``_lot`` and ``_turn``
    (which tell rows apart), ``_start`` (words of the source before the row)
    and ``_width`` (words in a block), and the draws (number, block, pass, shard, slot, and the words of
    the source from ``_from`` up to ``_to``).  A block has ``block_words``
    words; a shard gets about ``shard_blocks``.
    """
    # Texts stay behind: their sizes and hashes are all that is ordered and joined.
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("_same"), *row_key())
    lots = max(1, -(-docs.count() // 1024))
    lot = F.pmod(F.xxhash64("doc_id", "_same"), F.lit(lots))
    lot_sizes = stored(sized.groupBy("source", lot.alias("_lot")).agg(F.sum("size").alias("lot_size")), "mixing")
    sources = stored(
        with_quotas(
            targets(lot_sizes.groupBy("source").agg(F.sum("lot_size").alias("source_size")), weights, share, most), block_words, most, seed
        ).withColumn("_width", F.lit(block_words).cast("long")),
        "mixing",
    )
    total = sources.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    before = Window.partitionBy("source").orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    known = lot_sizes.select(
        F.col("source").alias("_source"),
        F.col("_lot").alias("_of"),
        F.coalesce(F.sum("lot_size").over(before), F.lit(0)).alias("_lot_start"),
    ).join(
        sources.select(F.col("source").alias("_named"), F.col("number").alias("_number"), "source_size", "target", "_width"),
        F.col("_source").eqNullSafe(F.col("_named")),
    )
    order = Window.partitionBy("source", "_lot").orderBy("doc_id", "size", "_same")
    placed = (
        sized.withColumn("_lot", lot)
        .withColumn("_turn", F.row_number().over(order))
        .withColumn("_words_before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(known, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_lot") == F.col("_of")))
        .withColumn("_start", F.col("_lot_start") + F.col("_words_before"))
        .drop("_source", "_of", "_named", "_lot_start", "_words_before", "_same")
    )
    # Stored, so that the planner knows how many there are and broadcasts only few.
    return placed, stored(draws(sources, total, max(1, -(-total // shard_blocks)), seed), "mixing")


def draws(sources: DataFrame, total: int, shards: int, seed: int) -> DataFrame:
    """Each block the mix takes: (number, block, pass, shard, slot, and its words from ``_from`` up to ``_to``)."""
    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        split_quotas(sources, total, shards, seed)
        .withColumn("first", F.coalesce(F.sum("taken").over(earlier), F.lit(0)))
        .join(sources.select("number", "blocks", "quota", "last_words", "_width"), "number")
    )
    ranges = ranges.repartition(1 + shards // 16, "shard")  # a task draws the blocks of about 16 shards
    drawn = ranges.select(
        "number", "shard", "blocks", "quota", "last_words", "_width", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("taken") - 1)).alias("draw")
    ).withColumn("pass", F.floor(F.col("draw") / F.col("blocks")))
    block = permuted_block("draw % blocks", "blocks", f"{seed}, number, pass")
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "number", "draw"), "number", "draw")
    words = F.when(F.col("draw") == F.col("quota") - 1, F.col("last_words")).otherwise(F.col("_width"))
    return drawn.select(
        F.col("number").alias("_drawn_of"),
        block.alias("_drawn_block"),
        "pass",
        "shard",
        (F.row_number().over(shuffled) - 1).alias("slot"),
        words.alias("_words"),
        "_width",
    ).select(
        "_drawn_of",
        "_drawn_block",
        "pass",
        "shard",
        "slot",
        (F.col("_drawn_block") * F.col("_width")).alias("_from"),
        (F.col("_drawn_block") * F.col("_width") + F.col("_words")).alias("_to"),
    )


def runs(draws: DataFrame) -> DataFrame:
    """The draws with neighbouring blocks of a pass and shard joined.

    All blocks of a run get its slot, ``_from`` and ``_to``, and its first
    block as ``_run``.
    """
    order = Window.partitionBy("_drawn_of", "pass", "shard").orderBy("_drawn_block")
    begins = F.coalesce(F.lag("_to").over(order) != F.col("_from"), F.lit(True))
    run = Window.partitionBy("_drawn_of", "pass", "shard", "_run")
    return (
        draws.withColumn("_begins", begins)
        .withColumn("_run", F.last(F.when(F.col("_begins"), F.col("_drawn_block")), ignorenulls=True).over(order))
        .withColumn("slot", F.max(F.when(F.col("_begins"), F.col("slot"))).over(run))
        .withColumn("_from", F.min("_from").over(run))
        .withColumn("_to", F.max("_to").over(run))
        .drop("_begins")
    )


def _blocks() -> Column:
    """The numbers of the blocks that hold words of a row; none for a row without words."""
    first = F.floor(F.col("_start") / F.col("_width"))
    last = F.floor((F.col("_start") + F.col("size") - 1) / F.col("_width"))
    return F.when(F.col("size") > 0, F.sequence(first, last))


def _span() -> tuple[Column, Column]:
    """Of a row's words from ``_from`` up to ``_to``: how many come before them, and their number."""
    skipped = F.greatest(F.col("_from") - F.col("_start"), F.lit(0))
    return skipped, F.greatest(F.least(F.col("_to") - F.col("_start"), F.col("size")) - skipped, F.lit(0))


def _drawn() -> Column:
    return (F.col("_number") == F.col("_drawn_of")) & (F.col("_block") == F.col("_drawn_block"))


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """One row for each document: how many of its words the mix takes.

    Returns doc_id, size, source_size, target and ``taken`` (repeats counted).
    A null text has no words and a null source is a source of its own.
    Repeated rows stay apart; an empty table gives an empty result.
    """
    placed, taken = planned(docs.select("doc_id", "source", "text"), **options)
    cut = placed.withColumn("_block", F.explode_outer(_blocks()))
    own = ["doc_id", "size", "source_size", "target", "_number", "_lot", "_turn"]
    return (
        cut.join(taken, _drawn(), "left")
        .groupBy(*own)
        .agg(F.coalesce(F.sum(F.when(F.col("shard").isNotNull(), _span()[1])), F.lit(0)).alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for each piece of text taken, with shard, slot and place.

    A piece is the part of a document that lies in neighbouring blocks drawn
    for one shard, white space included; a document's other columns are
    repeated on its pieces.  Pieces with equal shard and slot follow each other
    in their source, in the order of ``place``.
    """
    docs = docs.drop("shard", "slot", "place")
    placed, taken = planned(docs, **options)
    row = [*KEY, "_number", "_lot", "_turn"]
    skipped, count = _span()
    first = F.floor(F.col("_start") / F.col("_width"))
    # Rows that are equal get one list, with an entry for each of them that has pieces.
    pieces = (
        placed.select(*row, "_start", "size", "_width", F.explode(_blocks()).alias("_block"))
        .join(runs(taken), _drawn())
        .where((F.col("_block") == F.greatest(first, F.col("_run"))) & (count > 0))
        .groupBy(*row)
        .agg(
            F.collect_list(
                F.struct("shard", "slot", (F.col("_start") + skipped).alias("place"), skipped.alias("_skipped"), count.alias("_count"))
            ).alias("_pieces")
        )
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(F.struct("_number", "_lot", "_turn", "_pieces")))["_pieces"].alias("_lists"))
    )
    words = F.regexp_extract_all("text", F.lit(rf"(?:^[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"), F.lit(0))

    def piece(words: Column, p: Column) -> Column:
        part = F.array_join(F.slice(words, (p["_skipped"] + 1).cast("int"), p["_count"].cast("int")), "")
        return F.struct(p["shard"].alias("shard"), p["slot"].alias("slot"), p["place"].alias("place"), part.alias("_part"))

    # Texts move once: numbering equal rows and joining deal them alike.
    turn = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.lit(0)))
    keyed = docs.select("*", *row_key()).withColumn("_copy", turn)
    cut = let(words, lambda w: F.transform("_pieces", lambda p: piece(w, p)))
    kept = [c for c in docs.columns if c != "text"]
    return (
        keyed.join(pieces, KEY)
        .withColumn("_pieces", F.get("_lists", F.col("_copy") - 1))
        .where(F.col("_pieces").isNotNull())
        .select(*kept, F.inline(cut))
        .withColumnRenamed("_part", "text")
        .select(*docs.columns, "shard", "slot", "place")
    )
