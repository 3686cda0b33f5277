"""Connected components of a large graph by merging the forests of its parts.

Every task ties the vertices of its own links to a root. A vertex that several
tasks tied to different roots links these, which makes a smaller graph of
roots, and so on until no roots are linked. No task gathers the links of one
vertex, so a vertex may have any number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import mix
from txnscope.session import fresh_dir

#: Links that a task ties together at once, which bounds its memory.
TIED = 1 << 20


def tie(a: np.ndarray, b: np.ndarray, level: int) -> list[np.ndarray]:
    """The vertices of some links, and for each the root that it is tied to.

    Roots are chosen at random, anew on each level. A fixed order could make long chains shrink by one link a level.
    """
    vertices, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = np.argsort(mix(vertices.view(np.uint64) + mix(np.full(1, level, np.uint64))))
    place = np.empty_like(order)
    place[order] = root = np.arange(len(order))
    a, b = place[ends[: len(a)]], place[ends[len(a) :]]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return [vertices, vertices[order[root[place]]]]


def _forests(level: int):
    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            size += len(batch)
            if size >= TIED:
                yield pa.record_batch(tie(*map(np.concatenate, zip(*held)), level), ["vertex", "root"])
                held, size = [], 0
        if size:
            yield pa.record_batch(tie(*map(np.concatenate, zip(*held)), level), ["vertex", "root"])

    return forests


def components(links: DataFrame) -> DataFrame:
    """A root for each linked vertex: one vertex of its component, the same for all that can reach each other.

    ``links`` has two long columns, an edge in each row; rows with a null are
    left out. Returns vertex and root, read from the shared folder. The number
    of levels grows with the logarithm of the longest path.
    """
    spark, path, levels = links.sparkSession, fresh_dir(links.sparkSession, "components"), []
    while True:
        # As many roots per vertex as tasks have links of it.
        tied = links.dropna().mapInArrow(_forests(len(levels)), "vertex long, root long").groupBy("vertex").agg(F.collect_set("root").alias("roots"))
        tied.write.parquet(f"{path}/{len(levels)}")
        levels.append(spark.read.parquet(f"{path}/{len(levels)}"))
        left = levels[-1].agg(F.sum(F.size("roots") - 1)).first()[0]
        if not left:
            break
        # The fewer tasks hold the remaining links, the fewer levels follow.
        linked = levels[-1].select(F.col("roots")[0].alias("a"), F.explode(F.slice("roots", 2, F.size("roots"))).alias("b"))
        links = linked.coalesce(left // TIED + 1)
    roots = None
    for level in reversed(levels):
        tied = level.select("vertex", F.col("roots")[0].alias("root"))
        if roots is not None:
            above = roots.toDF("root", "top")
            tied = tied.join(above, "root", "left").select("vertex", F.coalesce("top", "root").alias("root"))
        roots = tied
    if len(levels) == 1:
        return roots
    roots.write.parquet(f"{path}/roots")
    return spark.read.parquet(f"{path}/roots")
