"""Finding the rows that a set of ids may hold, without moving the other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # of all marks together: 16 MB go to each executor, whatever the number of ids
BLOCK_BITS = 1 << 15


def with_mark(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` with a column ``marked``: False only where the value of ``key`` isn't in ``ids``.

    Both hold the ids in a column ``key``, as long. Each id sets one of a fixed number of
    bits, so other rows may be marked as well; the caller joins the marked rows with
    ``ids``. Rows with large texts then needn't be shuffled to find the few that matter.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    block, at = F.shiftright(place, 15), place.bitwiseAND(F.lit(BLOCK_BITS - 1))
    blocks = ids.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.expr("cast(conv(hex(substring(_bits, cast(_at div 8 as int) + 1, 1)), 16, 10) as int)")
    bit = F.expr("shiftleft(1, cast(_at % 8 as int))")
    return (rows.withColumn("_block", block).withColumn("_at", at).join(F.broadcast(blocks), "_block", "left")
            .withColumn("marked", F.coalesce(byte.bitwiseAND(bit) != 0, F.lit(False))).drop("_block", "_at", "_bits"))
