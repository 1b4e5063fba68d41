"""Filters of bounded size that drop most rows whose key another table lacks.

A join shuffles all rows, even if few find a partner. A filter has one bit for each value of a key's
leading bits, so that tasks can drop rows where they read them. Some rows without a partner pass, more
of them the more keys the table has, so what follows must be right with them too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The leading bits choose one of the parts, and the next ones a bit in it: 16 MB in all.
PART_BITS, PLACE_BITS = 8, 19


def key_filter(table: DataFrame, column: str) -> Broadcast:
    """The filter of the 64-bit hashes in ``column``, for :func:`may_have`."""

    def pack(rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PLACE_BITS, bool)
        bits[rows["place"].to_numpy()] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    place = F.shiftrightunsigned(column, 64 - PART_BITS - PLACE_BITS)
    places = table.select(F.shiftrightunsigned(column, 64 - PART_BITS).alias("part"),
                          place.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("place"))
    found = np.zeros((1 << PART_BITS, 1 << PLACE_BITS - 3), np.uint8)
    for row in places.groupBy("part").applyInArrow(pack, "part long, bits binary").collect():
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return table.sparkSession.sparkContext.broadcast(found.ravel())


def may_have(known: Broadcast, keys: pa.Array) -> pa.Array:
    """Whether each key may be in the filter's table; false only if it is not."""
    place = keys.to_numpy().view(np.uint64) >> np.uint64(64 - PART_BITS - PLACE_BITS)
    return pa.array((known.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool))


def possible_matches(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is in that of ``table``, and some others. Nothing is shuffled but the table."""
    known = key_filter(table, column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(may_have(known, batch.column(column)))

    return rows.mapInArrow(run, rows.schema)
