"""Left joins of many rows with a table of distinct keys, of any size and however often a key occurs.

A small table is broadcast. A larger one has to be shuffled, which would send all rows of a
frequent word, and all rows without a key, to one task each. So the frequent keys are counted out
and looked up in a broadcast table of bounded size, and their rows are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.session import BROADCAST_MAX_ROWS, written

# Keys of more than this share of all rows are frequent, so there are fewer of them than its inverse.
FREQUENT = 1 / 100_000
SPREAD = 1 << 20


@dataclass(frozen=True)
class Lookup:
    """A table of distinct keys, marked for broadcast if it is small."""

    table: DataFrame
    small: bool

    @staticmethod
    def of(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> Lookup:
        small = table.count() <= max_rows
        return Lookup(F.broadcast(table) if small else table, small)

    def join(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """All ``rows`` with the table's other columns, null where a row's key is null or not in the table.

        Rows that are equal in all columns stay together, so ``rows`` should carry what tells them apart.
        """
        return rows.join(self.table, list(keys), "left") if self.small else _split_join(rows, self.table, list(keys))


def _split_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in table.columns if c not in keys]
    counts = written(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "key-counts")
    n_rows = counts.agg(F.sum("_n")).first()[0] or 0
    frequent = counts.where(F.col("_n") > n_rows * FREQUENT).select(*keys)
    known = table.join(F.broadcast(frequent), keys)
    known = frequent.join(F.broadcast(known), keys, "left").select(*keys, F.struct(*values).alias("_known"))
    # Only rows with a rare key keep the number 0, which all rows of the shuffled table have.
    plain = [c for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    apart = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in keys), F.col("_known").isNotNull())
    marked = rows.join(F.broadcast(known), keys, "left").withColumn(
        "_spread", F.when(apart, 1 + F.pmod(F.xxhash64(*plain), F.lit(SPREAD))).otherwise(F.lit(0).cast("long")))
    rest = table.select(*keys, F.lit(0).cast("long").alias("_spread"), F.struct(*values).alias("_found"))
    return (marked.join(rest, [*keys, "_spread"], "left").withColumn("_value", F.coalesce("_known", "_found"))
            .select(*rows.columns, *(F.col("_value")[v].alias(v) for v in values)))
