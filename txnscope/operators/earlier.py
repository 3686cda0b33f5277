"""Running totals over the strictly earlier rows of the same key.

A window per key would put all rows of a shared corporate card or a large
marketplace into one task. Keys that own more than a set share of the rows are
therefore cut into time ranges. Each range runs on its own, and the totals of
the ranges before it are carried forward to it. At most as many keys as there are
shares can be busy, so the list of busy keys and the carried totals are small
however many rows there are, and both are broadcast. Every row is shuffled once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AT, _RANGE, _FROM, _WIDTH = "_at", "_range", "_range_from", "_range_width"

#: Time ranges per share of the rows. More than one, because traffic is denser at some times than at others.
RANGES_PER_SHARE = 4


def busy_keys(rows: DataFrame, key: str, shares: int) -> DataFrame | None:
    """Keys that own more than a ``shares``-th of all rows, with the start and width of their time ranges.

    ``rows`` has the key and ``_at``, the time in microseconds. None if no key is busy.
    """
    share = rows.count() / shares
    counted = rows.groupBy(key).agg(F.count(_AT).alias("n"), F.min(_AT).alias("first"), F.max(_AT).alias("last"))
    found = counted.where(F.col("n") > share).collect() if share else []
    if not found:
        return None
    widths = [(r[key], r["first"], (r["last"] - r["first"]) // math.ceil(RANGES_PER_SHARE * r["n"] / share) + 1) for r in found]
    key_type = rows.schema[key].dataType.simpleString()
    return rows.sparkSession.createDataFrame(widths, f"_busy_key {key_type}, {_FROM} long, {_WIDTH} long")


def _in_ranges(rows: DataFrame, key: str, busy: DataFrame | None, how: str = "left") -> DataFrame:
    """Add the number of the time range that a row lies in; keys that aren't busy have one range."""
    if busy is None:
        return rows.withColumn(_RANGE, F.lit(0).cast("long"))
    joined = rows.join(F.broadcast(busy), rows[key].eqNullSafe(busy["_busy_key"]), how)
    number = F.floor((F.col(_AT) - F.col(_FROM)) / F.col(_WIDTH))
    return joined.withColumn(_RANGE, F.coalesce(number, F.lit(0))).drop("_busy_key", _FROM, _WIDTH)


def with_earlier(
    rows: DataFrame, key: str, time_col: str, sums: dict[str, Column], maxima: dict[str, Column], shares: int | None = None
) -> DataFrame:
    """Add sums and maxima over the rows with the same ``key`` and an earlier ``time_col``.

    The row itself and others of the same instant don't count, wherever they
    stand in the table. Null keys form one group. A sum over nothing is 0, a
    maximum over nothing null; a row without a time has no earlier rows and is
    earlier than none. Rows of one key and one instant stay in one task.
    ``shares`` (default: twice the shuffle partitions) sets from which
    share of all rows on a key is cut into time ranges.
    """
    shares = shares or 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    timed = rows.withColumn(_AT, F.unix_micros(time_col))
    known = timed.where(F.col(_AT).isNotNull())
    busy = busy_keys(known.select(key, _AT), key, shares)

    # Rows without a time are dealt out by their content: they need no others.
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(shares)) - F.lit(shares)
    ranged = _in_ranges(timed, key, busy).withColumn(_RANGE, F.when(F.col(_AT).isNull(), spread).otherwise(F.col(_RANGE)))
    before = Window.partitionBy(key, _RANGE).orderBy(_AT).rangeBetween(Window.unboundedPreceding, -1)
    names = [*sums, *maxima]
    found = ranged.withColumns({n: F.sum(c).over(before) for n, c in sums.items()} | {n: F.max(c).over(before) for n, c in maxima.items()})

    if busy is not None:
        per_range = _in_ranges(known, key, busy, "inner").groupBy(key, _RANGE)
        totals = per_range.agg(*[F.sum(c).alias(n) for n, c in sums.items()], *[F.max(c).alias(n) for n, c in maxima.items()])
        earlier = Window.partitionBy(key).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select(
            F.col(key).alias("_carried_key"),
            F.col(_RANGE).alias("_carried_range"),
            *[F.sum(n).over(earlier).alias(f"_carried_{n}") for n in sums],
            *[F.max(n).over(earlier).alias(f"_carried_{n}") for n in maxima],
        )
        same = found[key].eqNullSafe(carried["_carried_key"]) & (found[_RANGE] == carried["_carried_range"])
        found = found.join(F.broadcast(carried), same, "left")
        zero = F.lit(0)
        found = found.withColumns(
            {n: F.coalesce(n, zero) + F.coalesce(f"_carried_{n}", zero) for n in sums} | {n: F.greatest(n, f"_carried_{n}") for n in maxima}
        )
    timeless = F.col(_AT).isNull()
    found = found.withColumns(
        {n: F.when(timeless, 0).otherwise(F.coalesce(n, F.lit(0))) for n in sums} | {n: F.when(~timeless, F.col(n)) for n in maxima}
    )
    return found.select(*rows.columns, *names)
