"""Global order statistics without a single-partition window.

``with_positions`` numbers rows 0..n-1 within each group in a given order.
It never moves a whole group into one task:

1. rows are range-partitioned on (group, order keys, unique tie-breaker), so a
   group that holds a third of all rows spreads over many partitions and
   repeated values do not pile up in one;
2. each partition is sorted and rows get their index inside the partition;
3. the numbered rows are checkpointed to the shared checkpoint folder, so
   everything below reads one fixed split;
4. a small table of per-(partition, group) counts (at most partitions +
   groups rows) gives each partition's offset within its group;
5. joining that table back gives every row its exact position.

Exact percentiles, ranks and deciles are filters and aggregates on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_pid"
_LOCAL = "_local"
_TIEBREAK = "_tiebreak"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def with_positions(
    df: DataFrame,
    order: list[Column],
    group_cols: list[str] | None = None,
    num_partitions: int | None = None,
    position_col: str = "position",
    size_col: str = "group_size",
) -> DataFrame:
    """Add a 0-based position within each group in ``order``, and the group's size.

    ``order`` holds sort expressions (``F.col("x").desc()`` and so on). Rows
    equal in every order key get consecutive positions in an arbitrary but
    fixed order.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order) + [F.col(_TIEBREAK).asc()]
    # The range split samples its input and then shuffles it: pin the input once
    # (with its tie-breaker) so upstream work is not done twice and both passes agree.
    source = df.withColumn(_TIEBREAK, F.monotonically_increasing_id()).checkpoint(eager=True)
    ranged = (
        source.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
    )
    ranged = ranged.withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    # Both the partition counts and the rows must see one and the same range split;
    # a reliable checkpoint pins it (and cuts lineage, so a lost executor cannot re-split it).
    ranged = ranged.checkpoint(eager=True)

    counts = ranged.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(_LOCAL).alias("_first")
    )
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    offsets = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_cnt").over(by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).withColumn(size_col, F.sum("_cnt").over(by_group))
    offsets = offsets.select(
        *[F.col(c).alias(f"_o_{c}") for c in [_PID, *group_cols]], "_before", "_first", size_col
    )
    cond = ranged[_PID] == offsets[f"_o_{_PID}"]
    for g in group_cols:
        cond = cond & ranged[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = ranged.join(offsets, cond, "inner")
    return joined.withColumn(position_col, F.col("_before") + F.col(_LOCAL) - F.col("_first")).drop(
        _PID, _LOCAL, _TIEBREAK, "_before", "_first", *[f"_o_{c}" for c in [_PID, *group_cols]]
    )


def _tile_of(position: int | Column, tiles: int, n: int):
    """The 1-based tile of a 0-based position, when ``n`` rows are cut into ``tiles``."""
    return ((position + 1) * tiles + n - 1) // n if isinstance(position, int) else F.ceil((position + 1) * F.lit(tiles) / F.lit(n))


def with_tiles(df: DataFrame, value_col: str, ties: list[Column], tiles: int, tile_col: str = "tile", accuracy: int = 10_000) -> DataFrame:
    """Cut rows into ``tiles`` of even size by a non-null number, equal ones in the order ``ties``; adds each row's tile from 1.

    Only rows near a cut are sorted. A sketch brackets the value at each cut. One pass counts the
    rows up to each bracket, which settles the tile of all rows between brackets. Where it doesn't,
    because the sketch was off, those rows are sorted too. ``df`` is read several
    times and checkpointed for it.
    """
    rows = df.checkpoint(eager=True)
    value = F.col(value_col)
    steps = [min(max(i / tiles + d / accuracy, 0.0), 1.0) for i in range(1, tiles) for d in (-2, 2)]
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value_col, steps or [0.5], accuracy).alias("at")).first()
    n = found["n"]
    if tiles == 1 or not n:
        return rows.withColumn(tile_col, F.lit(1).cast("int"))
    brackets: list[list[float]] = []
    for low, high in zip(found["at"][::2], found["at"][1::2]):
        if brackets and low <= brackets[-1][1]:
            brackets[-1][1] = max(high, brackets[-1][1])
        else:
            brackets.append([low, high])

    # Parts 0, 2, 4 ... lie between brackets and parts 1, 3, 5 ... in them.
    part = F.lit(0)
    for low, high in brackets:
        part = part + F.when(value > high, 2).when(value >= low, 1).otherwise(0)
    counted = {r["part"]: r["n"] for r in rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before, at, settled = {}, 0, {}
    for i in sorted(counted):
        before[i], last = at, at + counted[i] - 1
        if i % 2 == 0 and _tile_of(at, tiles, n) == _tile_of(last, tiles, n):
            settled[i] = _tile_of(at, tiles, n)
        at = last + 1

    def looked_up(of: Column, numbers: dict[int, int]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]), of)

    placed = rows.withColumn("_part", part)
    near = placed.where(~F.col("_part").isin([*settled])) if settled else placed
    sorted_ = with_positions(near, [value.asc(), *ties], ["_part"])
    tile = _tile_of(looked_up(F.col("_part"), before) + F.col("position"), tiles, n)
    result = sorted_.select(*df.columns, tile.cast("int").alias(tile_col))
    if settled:
        result = result.unionByName(placed.where(F.col("_part").isin([*settled])).select(*df.columns, looked_up(F.col("_part"), settled).cast("int").alias(tile_col)))
    return result


def index_at(n: Column, percent: int) -> Column:
    """0-based index floor(n * percent / 100), exact for integer percents."""
    return F.floor(n * F.lit(percent) / F.lit(100)).cast("bigint")


def _with_row_ranges(df: DataFrame, value_col: str, group_cols: list[str]) -> DataFrame:
    """Each group's distinct values with the positions ``_from`` to ``_to`` (exclusive) that their rows take in order."""
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + [F.col(value_col).asc()]
    # The range split reads its input twice, to sample and to shuffle it, and everything below needs one fixed split.
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_rows")).checkpoint(eager=True)
    ranged = counts.repartitionByRange(n_parts, *keys).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)

    parts = ranged.groupBy(_PID, *group_cols).agg(F.sum("_rows").alias("_part_rows"))
    by_group = Window.partitionBy(*group_cols)
    before = F.sum("_part_rows").over(by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select(
        *[F.col(c).alias(f"_o_{c}") for c in [_PID, *group_cols]],
        F.coalesce(before, F.lit(0)).alias("_before"),
        F.sum("_part_rows").over(by_group).alias("group_size"),
    )
    cond = ranged[_PID] == offsets[f"_o_{_PID}"]
    for g in group_cols:
        cond = cond & ranged[g].eqNullSafe(offsets[f"_o_{g}"])
    within = F.sum("_rows").over(Window.partitionBy(_PID, *group_cols).orderBy(value_col))
    placed = ranged.withColumn("_within", within).join(offsets, cond)
    to = F.col("_before") + F.col("_within")
    return placed.select(*group_cols, value_col, "group_size", (to - F.col("_rows")).alias("_from"), to.alias("_to"))


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    percents: dict[str, int],
    group_cols: list[str] | None = None,
    digits: int | None = 3,
    count_col: str = "sample_count",
) -> DataFrame:
    """Values at sorted 0-based index floor(n * p / 100) for each named percent, per group.

    Without groups the result is always one row; an empty input gives zeros.
    With groups there is one row per group present. Rows are counted per
    distinct value before anything is sorted, so only those counts are shuffled
    by range and checkpointed.
    """
    group_cols = list(group_cols or [])
    ranked = _with_row_ranges(df, value_col, group_cols)

    def holds(pct: int) -> Column:
        index = index_at(F.col("group_size"), pct)
        return (index >= F.col("_from")) & (index < F.col("_to"))

    picks = [F.max(F.when(holds(pct), F.col(value_col))).alias(name) for name, pct in percents.items()]
    wanted = None
    for pct in percents.values():
        wanted = holds(pct) if wanted is None else wanted | holds(pct)
    chosen = ranked.filter(wanted)
    if group_cols:
        result = chosen.groupBy(*group_cols).agg(*picks, F.max("group_size").alias(count_col))
        values = [F.round(F.col(n), digits).alias(n) if digits is not None else F.col(n) for n in percents]
        return result.select(*group_cols, *values, F.col(count_col).cast("bigint"))
    result = chosen.agg(*picks, F.max("group_size").alias(count_col))
    values = [
        F.coalesce(F.round(F.col(n), digits) if digits is not None else F.col(n), F.lit(0.0)).alias(n)
        for n in percents
    ]
    return result.select(*values, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    Each task keeps its own best ``k`` before they are merged, so at most
    k x tasks rows move; the ranking window then runs over k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
