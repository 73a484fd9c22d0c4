"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def sample_per_class(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each non-null ``label``, picked by a hash of ``key``.

    Classes with fewer rows stay whole. The same rows come back on every run
    and for any partitioning. An empty table gives an empty sample.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(_STEPS, size * _STEPS // n))])
    picked = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_STEPS)) < share[F.col(label)]
    return rows.where(F.col(label).isNotNull() & picked)
