"""Joins that survive very frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8


def join_frequent(many: DataFrame, few: DataFrame, key: str | list[str], how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join on ``key`` where ``few`` has a few narrow rows a key and ``many`` may repeat a key without limit.

    Each row of ``few`` is copied ``salts`` times, so that a frequent key of ``many`` is
    shared out among as many tasks.
    """
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in many.columns if c not in keys]
    salted = many.withColumn("salt", F.pmod(F.xxhash64(*(rest or keys)), F.lit(salts)))
    copies = few.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted.join(copies, [*keys, "salt"], how).drop("salt")
