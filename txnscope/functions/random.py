"""Reproducible random draws keyed by (seed, field, row id).

Each draw hashes its key with xxHash64 inside the JVM, so a row's values do
not depend on partitioning, task order or how many rows are generated, and
any slice of the id range can be regenerated alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, field: str, row_id) -> Column:
    """Uniform draw in (0, 1): the top 53 bits of the hash, offset by half a step."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(field), _col(row_id)), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def integer_between(seed: int, field: str, row_id, low: int, high: int) -> Column:
    """Uniform integer in [low, high]."""
    return (F.lit(low) + F.floor(uniform(seed, field, row_id) * F.lit(high - low + 1))).cast("bigint")


def choice(seed: int, field: str, row_id, values: list[str]) -> Column:
    """Uniform choice from a list of strings."""
    index = F.floor(uniform(seed, field, row_id) * F.lit(len(values))).cast("int") + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def bernoulli(seed: int, field: str, row_id, p: float) -> Column:
    return (uniform(seed, field, row_id) < F.lit(p)).cast("bigint")


def lognormal(seed: int, field: str, row_id, mean: float, sigma: float) -> Column:
    """Lognormal draw by the Box-Muller transform of two uniform draws."""
    u1 = uniform(seed, f"{field}:1", row_id)
    u2 = uniform(seed, f"{field}:2", row_id)
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.exp(F.lit(mean) + F.lit(sigma) * normal)
