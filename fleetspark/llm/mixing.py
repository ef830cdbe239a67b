"""Mixing sources to target weights with a proportionally fair (Pfair) schedule.

Each source's documents are laid end to end and cut into blocks of equal size. Block ``k``,
counted from 0, of a source with weight ``w`` is released at slot ``floor(k / w)`` and due before
slot ``ceil((k + 1) / w)``. Every slot goes to the released block with the earliest deadline. After
any ``t`` slots, a source has then had ``w * t`` blocks, give or take less than one (Baruah et al.,
"Proportionate Progress", 1996).

Weights are whole ``shares`` of a ``period``, after which the schedule repeats. One period is
therefore enough to give any block its slot by arithmetic. Only built-in functions are used.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    getbit,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetspark.functions.basics import let
from fleetspark.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    with_prefix_sums,
    stored,
    text_or_empty,
)
from fleetspark.operators.keyed import lookup_join
from fleetspark.sources.tables import create_literal_table

_EPOCH_BATCH_SIZE = 256
_TURN_BATCH_SIZE = 4096
_PIECES_PER_SEGMENT = 16

# Rounding changes a share of this size or more by at most one percent.
_MIN_SHARE = 50
# Given weights are rounded to this many slots if they need more, so that slots fit 64 bits.
_MAX_PERIOD = 10**8
# Ranges of up to 2 ** _LOCAL_LEVELS slots are scheduled without another shuffle, and those of over
# 2 ** _TASK_LEVELS are ranked by many tasks.
_LOCAL_LEVELS, _TASK_LEVELS = 14, 20


def _floor_div(numerator: Column, denominator: Column | int) -> Column:
    return call_function("div", numerator, lit(denominator))


def _ceil_div(numerator: Column, denominator: Column | int) -> Column:
    return _floor_div(numerator + denominator - 1, denominator)


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return _floor_div(block * period, share)


def _deadline(block: Column, share: Column, period: int) -> Column:
    return _ceil_div((block + 1) * period, share)


def _shares_from_weights(
    sizes: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    """The sources with a positive weight, which becomes the least whole numbers in that ratio."""
    if min(weights.values(), default=0) < 0:
        raise ValueError("weights cannot be negative")
    exact = {
        name: Fraction(weight).limit_denominator(10**9)
        for name, weight in weights.items()
    }
    common = math.lcm(*(weight.denominator for weight in exact.values()))
    unit = Fraction(
        math.gcd(*(int(weight * common) for weight in exact.values())), common
    )
    unit = max(unit, sum(exact.values()) / _MAX_PERIOD)
    shares = (
        (name, math.ceil(weight / unit)) for name, weight in exact.items() if weight
    )
    given = create_literal_table(sizes.sparkSession, shares, "name string, share long")
    return sizes.join(given, col("source").eqNullSafe(col("name"))).drop("name")


def _shares_from_temperature(
    sizes: DataFrame, temperature: float, resolution: int
) -> DataFrame:
    weight = F.pow("source_size", 1 / temperature)
    total, least = sizes.agg(F.sum(weight), F.min(weight)).first()
    scale = max(resolution / total, _MIN_SHARE / least) if total else 1.0
    return sizes.withColumn("share", F.round(weight * scale).cast("long"))


def _build_schedule(sources: DataFrame, period: int, horizon: int) -> DataFrame:
    """The ``turn`` (slot within a period) of each source's ``nth`` block, up to the horizon.

    Earliest deadline first is run on ranges of slots (Dekel and Sahni, "Binary Trees and Parallel
    Scheduling Algorithms", 1983). As the ranges double, a bit of ``fits`` notes whether a block is
    served in the range of its release if none waits from before. As they halve again, a first half
    goes to the most urgent of the blocks that fit it or wait from before.
    """
    levels = horizon.bit_length()
    nth, share, release, turn = map(col, ("nth", "share", "release", "turn"))

    def fits(level: int) -> Column:
        return getbit("fits", lit(level)) == 1

    def ranked(
        blocks: DataFrame, slot: Column, level: int, competes: Column
    ) -> DataFrame:
        """Rank the competing blocks of each range of that level by urgency."""
        keys = (
            shiftright(slot, max(level, _LOCAL_LEVELS)),
            shiftright(slot, level),
            competes,
        )
        if level > _TASK_LEVELS:
            blocks = blocks.drop("part", "rank").withColumns(
                {"range": keys[1], "rival": competes}
            )
            ahead = {"rank": col("rival").cast("long")}
            blocks = with_prefix_sums(
                blocks, ["deadline", "source_no"], ahead, within=["range"]
            )
            return blocks.withColumn("rank", when(col("rival"), col("rank") + 1))
        if level >= _LOCAL_LEVELS or "part" not in blocks.columns:
            blocks = blocks.withColumn("part", keys[0]).repartition("part")
        rivals = Window.partitionBy("part", *keys[1:]).orderBy("deadline", "source_no")
        return blocks.withColumn("rank", when(competes, row_number().over(rivals)))

    count = _ceil_div(share * horizon, period)
    blocks = (
        sources.withColumn(
            "nth", explode(sequence(lit(0), count - 1, lit(_TURN_BATCH_SIZE)))
        )
        .repartition("source_no", "nth")
        .withColumn(
            "nth", explode(sequence(nth, F.least(nth + _TURN_BATCH_SIZE, count) - 1))
        )
        .select(
            "source_no",
            nth,
            _release_slot(nth, share, period).alias("release"),
            _deadline(nth, share, period).alias("deadline"),
            *(lit(0).cast("long").alias(name) for name in ("fits", "turn")),
        )
    )
    for level in range(levels):
        if level:
            # What overflows a first half competes for the second with what fitted that.
            competes = fits(level - 1) == (getbit(release, lit(level - 1)) == 1)
            served = coalesce(col("rank") <= 2 ** (level - 1), fits(level - 1))
        else:
            competes, served = lit(True), col("rank") == 1
        noted = col("fits") + served.cast("long") * 2**level
        blocks = ranked(blocks, release, level, competes).withColumn("fits", noted)
    blocks = stored(blocks.drop("part", "rank"))
    for level in reversed(range(levels)):
        competes = (release < turn) | ((release < turn + 2**level) & fits(level))
        half = when(col("rank") <= 2**level, turn).otherwise(turn + 2**level)
        blocks = ranked(blocks, turn, level + 1, competes).withColumn("turn", half)
    return blocks.where(turn < horizon).select("source_no", "nth", "turn")


def _with_slots(blocks: DataFrame, turns: DataFrame, period: int) -> DataFrame:
    block, share = col("block"), col("share")
    placed = blocks.withColumn("nth", block % share).join(turns, ["source_no", "nth"])
    return placed.withColumn("slot", _floor_div(block, share) * period + col("turn"))


def _schedule_until_exhausted(
    sources: DataFrame, period: int, block_size: int, until: str
) -> tuple[int, DataFrame]:
    """The slots until all sources, or the first one, have run out, and the turns up to then."""
    source_size = col("source_size")
    final_block, deciding, length = {
        "all": (_ceil_div(source_size, block_size) - 1, F.max, F.max("slot") + 1),
        "first": (_floor_div(source_size, block_size), F.min, F.min("slot")),
    }[until]
    # The stream ends by that deadline, so a longer period is not scheduled in full.
    due = (
        sources.agg(deciding(_deadline(final_block, col("share"), period))).first()[0]
        or 1
    )
    turns = stored(_build_schedule(sources, period, min(due, period)))
    final = _with_slots(sources.withColumn("block", final_block), turns, period)
    return final.agg(length).first()[0] or 0, turns


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    block_size: int = 8192,
    until: Literal["all", "first"] | int = "all",
    temperature: float = 2.0,
    resolution: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Lay the documents out as one stream in which every ``source`` has its target weight.

    ``weights`` are relative; sources without a positive weight are left out, as are weights
    without documents. By default a source weighs its size to the power ``1 / temperature``,
    rounded to one in ``resolution``, or as much finer as keeps every share within one percent,
    however many sources there are. Given ``weights`` are exact to eight digits.

    Sizes are characters, and each document has one more, which marks its end. The stream goes on
    ``until`` ``"all"`` documents have been used, repeating the smaller sources, until the
    ``"first"`` source runs out, or for a given number of blocks. :func:`source_usage` tells what
    that means for each source. Within a source, documents are shuffled by ``seed``.

    Returns a row for each piece of a document in a block: the ``slot`` of the block in the stream
    and the piece's ``offset`` in it; ``doc_id``, ``text_hash`` and characters ``start`` to ``end``;
    ``source``, ``weight`` and ``epoch``; and the source's ``block`` with its ``release`` and
    ``deadline``. A null source is a source like any other, and the first in ties between deadlines,
    which go by name. Null and empty texts take one character. Repeated rows and rows without id
    are all used.
    Long texts are read whole, other columns are ignored, and an empty table gives no rows.
    """
    rows = stored(
        documents.select(
            col("doc_id").cast("long"),
            xxhash64(text_or_empty()).alias("text_hash"),
            col("source").cast("string"),
            (F.length(text_or_empty()).cast("long") + 1).alias("size"),
        )
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = stored(_shares_from_temperature(sizes, temperature, resolution))
    else:
        sources = stored(_shares_from_weights(sizes, weights))
    period = sources.agg(F.sum("share")).first()[0] or 1
    sources = stored(with_prefix_sums(sources, ["source"], {"source_no": lit(1)}))

    block = col("block")
    share = col("share")
    source_size = col("source_size")
    if isinstance(until, int):
        slots = until
        turns = stored(_build_schedule(sources, period, min(max(until, 1), period)))
    else:
        slots, turns = _schedule_until_exhausted(sources, period, block_size, until)

    named = sources.withColumnRenamed("source", "name")
    laid_out = with_prefix_sums(
        rows.join(named, col("source").eqNullSafe(col("name"))).drop("name"),
        order=[xxhash64(lit(seed), *ROW_KEY), *ROW_KEY],
        amounts={"origin": col("size")},
        within=["source_no"],
    )
    needed = _ceil_div(share * slots, period) * block_size - col("origin")
    last_epoch = _floor_div(needed - 1, source_size)
    epochs = sequence(
        "epoch", F.least(col("epoch") + _EPOCH_BATCH_SIZE - 1, last_epoch)
    )
    begin = col("epoch") * source_size + col("origin")
    blocks = sequence(
        *(_floor_div(at, block_size) for at in (begin, begin + col("size") - 1))
    )
    pieces = (
        laid_out.where(needed > 0)
        # A tiny source is repeated very often, so its epochs are dealt out before they unfold.
        .withColumn(
            "epoch", explode(sequence(lit(0), last_epoch, lit(_EPOCH_BATCH_SIZE)))
        )
        .repartition("source_no", "origin", "epoch")
        .withColumn("epoch", explode(epochs))
        .withColumn("block", explode(blocks))
    )
    into_block = begin - block * block_size
    return (
        _with_slots(pieces, turns, period)
        .where(col("slot") < slots)
        .select(
            "slot",
            greatest(into_block, lit(0)).alias("offset"),
            *ROW_KEY,
            greatest(-into_block, lit(0)).alias("start"),
            F.least(block_size - into_block, "size").alias("end"),
            "source",
            (share / period).alias("weight"),
            "epoch",
            block,
            _release_slot(block, share, period).alias("release"),
            _deadline(block, share, period).alias("deadline"),
        )
    )


def summarize_source_usage(pieces: DataFrame, documents: DataFrame) -> DataFrame:
    """For each ``source``: its ``size``, its ``epochs`` in a mixture, and what stays ``unused``."""
    size = F.length(text_or_empty()).cast("long") + 1
    offered = documents.select(col("source").cast("string"), size.alias("size"))
    taken = pieces.select("source", (col("end") - col("start")).alias("used"))
    total = F.sum("size")
    used = coalesce(F.sum("used"), lit(0))
    unused = greatest(total - used, lit(0)).alias("unused")
    both = offered.unionByName(taken, allowMissingColumns=True)
    return both.groupBy("source").agg(
        total.alias("size"), (used / total).alias("epochs"), unused
    )


def _split_into_segments(text: Column, length: int, overlap: int) -> Column:
    """A text cut every ``length`` characters, each part followed by the next ``overlap`` ones."""

    def with_overlap(parts: Column) -> Column:
        return transform(
            parts,
            lambda part, at: concat_ws("", part, get(parts, at + 1).substr(1, overlap)),
        )

    parts = regexp_extract_all(text, lit(f"(?s).{{1,{length}}}+"), 0)
    return when(octet_length(text) <= length, array(text)).otherwise(
        let(parts, with_overlap)
    )


def with_piece_texts(
    pieces: DataFrame, documents: DataFrame, end_mark: str = "\n"
) -> DataFrame:
    """Add each piece's ``text`` to a mixture. ``end_mark`` is the character after a document.

    Finding a character in UTF-8 means reading all before it. Texts are therefore cut once into
    segments of a few blocks, and a piece is joined with its segment alone. The work on a very long
    text thus grows only with its length, and is spread over tasks.
    """
    size = col("end") - col("start")
    longest = pieces.agg(F.max(size)).first()[0] or 1
    length = longest * _PIECES_PER_SEGMENT
    marked = concat("text", lit(end_mark))
    segments = (
        select_keyed_texts(documents)
        .select(
            struct(*ROW_KEY), posexplode(_split_into_segments(marked, length, longest))
        )
        .toDF("row_key", "segment_no", "segment")
        .dropDuplicates(["row_key", "segment_no"])
    )
    placed = pieces.withColumns(
        {"row_key": struct(*ROW_KEY), "segment_no": _floor_div(col("start"), length)}
    )
    text = col("segment").substr(col("start") % length + 1, size).alias("text")
    found = lookup_join(placed, segments, "row_key", "segment_no", how="inner")
    return found.select(*pieces.columns, text)
