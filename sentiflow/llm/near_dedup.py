"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's sketch fills its bins in rounds. In each round every shingle is hashed into
one bin, and the first value to arrive stays. In the second half of the rounds all
shingles go to one given bin each time, so every bin is filled at the latest then. Two
sketches agree in a bin with a probability equal to the similarity of the sets. Documents
that agree in all bins of some band are candidates, and their full sets decide.

Equal sets are settled first by a digest. Candidates are then compared in two steps that
avoid comparing every pair of a large group: first each document with the best connected
one of its bucket, then only documents that found no link with the others of the group,
in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.components import connected_components
from sentiflow.llm.saved import saved
from sentiflow.llm.words import mix, shingle_hashes, word_hashes
from sentiflow.sources.tables import read_table

SIMILARITY_PERCENT = 80
BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
BLOCK = 512
COLUMNS = 4096
# Groups without any id get numbers from here on, above all real ids.
NO_ID = 1 << 62

_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) << np.uint64(20))
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(items: np.ndarray) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of 64-bit hashes: one number per bin."""
    filled = np.full(BINS, _EMPTY)
    done = 0
    step = max(1, math.ceil(1.2 * BINS * math.log(BINS) / len(items)))
    while done < 2 * BINS and (filled == _EMPTY).any():
        rounds = np.arange(done, min(done + step, 2 * BINS), dtype=np.uint64)[:, None]
        h = mix(items ^ _SEEDS[done:done + len(rounds), None])
        bins = np.where(rounds < BINS, ((h >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32), rounds - np.uint64(BINS))
        # A value of an earlier round is smaller than any of a later one.
        np.minimum.at(filled, bins.ravel().astype(np.int64), ((rounds << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))).ravel())
        done += len(rounds)
    return filled


def band_hashes(filled: np.ndarray) -> np.ndarray:
    h = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in filled.reshape(BANDS, ROWS).T:
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + column)
    return h.view(np.int64)


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id, text_hash, n, d1, d2, bands`` of each row of ``id, text_hash, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at = word_hashes(batch.column("text"))
            sizes, digests, bands = [], [], []
            for a, b in zip(at[:-1], at[1:], strict=True):
                shingles = shingle_hashes(words[a:b], shingle_words)
                sizes.append(len(shingles))
                digests.append(np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64))
                bands.append(band_hashes(sketch(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array([d[0] for d in digests], pa.int64()), pa.array([d[1] for d in digests], pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "text_hash", "n", "d1", "d2", "bands"])

    return docs.mapInArrow(run, "id long, text_hash long, n long, d1 long, d2 long, bands array<long>")


def _shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``node, shingles`` of each row of ``node, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at = word_hashes(batch.column("text"))
            sets = [shingle_hashes(words[a:b], shingle_words).view(np.int64) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles array<long>")


def _similar(n_both: Column, n_a: Column, n_b: Column) -> Column:
    return 100 * n_both >= SIMILARITY_PERCENT * (n_a + n_b - n_both)


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """For each set of ``left`` and each of ``right``, whether they are similar enough."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), n) for side, n in zip((left, right), sizes, strict=True)]
    values = [np.concatenate(side) for side in (left, right)]
    shared = np.intersect1d(*values)
    both = np.zeros((len(left), len(right)), np.float32)
    cells = []
    for r, v in zip(rows, values, strict=True):
        place = np.searchsorted(shared, v)
        hit = place < len(shared)
        hit[hit] = shared[place[hit]] == v[hit]
        order = np.argsort(place[hit], kind="stable")
        cells.append((r[hit][order], place[hit][order]))
    for start in range(0, len(shared), COLUMNS):
        parts = []
        for (r, c), side in zip(cells, (left, right), strict=True):
            a, b = np.searchsorted(c, [start, start + COLUMNS])
            part = np.zeros((len(side), COLUMNS), np.float32)
            part[r[a:b], c[a:b] - start] = 1
            parts.append(part)
        both += parts[0] @ parts[1].T
    return 100 * both >= SIMILARITY_PERCENT * (sizes[0][:, None] + sizes[1][None, :] - both)


def _links_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between components, found by comparing unsettled documents with their whole group.

    ``members`` has ``hub, node, component, unsettled``. Groups are cut into blocks, and
    small groups share one, so that a task holds about ``BLOCK`` documents of either side.
    """
    counts = (members.groupBy("hub").agg(F.count("*").alias("n"), F.count_if("unsettled").alias("n_open"))
              .where("n > 1 AND n_open > 0"))
    small = members.join(counts, "hub").where(F.col("n") <= BLOCK)
    packs = max(1, small.count() // BLOCK)
    group = F.when(F.col("n") <= BLOCK, F.pmod(F.xxhash64("hub"), F.lit(packs))).otherwise(F.xxhash64(F.lit("large"), "hub"))
    rows = members.join(counts, "hub").select(
        group.alias("group"), "node", "component", "unsettled",
        F.ceil(F.col("n_open") / BLOCK).alias("n_left"), F.ceil(F.col("n") / BLOCK).alias("n_right"))
    own_left, own_right = F.pmod(F.xxhash64("node"), "n_left"), F.pmod(F.xxhash64("node", F.lit(1)), "n_right")
    left = rows.where("unsettled").select("group", "node", "component", F.lit(True).alias("is_left"), own_left.alias("i"),
                                          F.explode(F.sequence(F.lit(0), F.col("n_right") - 1)).alias("j"))
    right = rows.select("group", "node", "component", F.lit(False).alias("is_left"),
                        F.explode(F.sequence(F.lit(0), F.col("n_left") - 1)).alias("i"), own_right.alias("j"))
    right = right.select(*left.columns)

    def compare(table: pa.Table) -> pa.Table:
        is_left = table["is_left"].to_numpy()
        node, component = table["node"].to_numpy(), table["component"].to_numpy()
        sets = [np.asarray(s.values) for s in table["shingles"].combine_chunks()]
        a, b = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        links = np.zeros((0, 2), np.int64)
        if len(a) and len(b):
            x, y = np.nonzero(similar_pairs([sets[i] for i in a], [sets[i] for i in b]))
            pairs = np.column_stack([component[a[x]], component[b[y]]])
            links = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        return pa.table({"a": pa.array(links[:, 0], pa.int64()), "b": pa.array(links[:, 1], pa.int64())})

    return (left.unionByName(right).distinct().join(sets, "node").groupBy("group", "i", "j")
            .applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each input row.

    Documents whose sets of word shingles have a similarity of at least 80 % are linked;
    ``component_id`` is the smallest id that a document reaches over links. A text with
    fewer words than a shingle is one shingle. Null and empty texts are linked with
    nothing. Rows that repeat an id are one document. Rows without an id can link others;
    where no row of a component has an id, ``component_id`` is null and all rows stay.
    Of a pair with similarity 0.8, banding misses one in 200,000, and fewer the more alike
    they are.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    sketches = saved(_sketches(rows, shingle_words), "sketches")
    d1 = F.col("d1").bitwiseAND(F.lit(NO_ID - 1)) + F.lit(NO_ID)
    groups = saved(sketches.where("n > 0").groupBy("d1", "d2").agg(
        F.min("id").alias("id"), F.coalesce(F.min_by("text_hash", "id"), F.first("text_hash")).alias("text_hash"),
        F.first("n").alias("n"), F.first("bands").alias("bands")).withColumn("node", F.coalesce("id", d1)), "equal-sets")

    buckets = groups.select("node", "n", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(buckets.join(sizes, "bucket"), "shared-buckets")
    reach = shared.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = (shared.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node", "n")).alias("hub")))
    members = saved(shared.join(hubs, "bucket").select(F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n"), "node", "n")
                    .where("hub != node").distinct(), "bucket-members")

    wanted = members.select("node").unionByName(members.select(F.col("hub").alias("node"))).distinct()
    chosen = groups.join(wanted, "node").select("node", F.col("id").alias("own_id"), F.col("text_hash").alias("own_hash"))
    texts = rows.join(chosen, (F.col("text_hash") == F.col("own_hash")) & F.col("id").eqNullSafe(F.col("own_id")))
    sets = saved(_shingles(texts.select("node", "text"), shingle_words), "shingle-sets")

    near = members.where(_similar(F.least("n", "hub_n"), F.col("n"), F.col("hub_n")))
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    both = F.size(F.array_intersect("shingles", "hub_shingles"))
    stars = (near.join(sets, "node").join(hub_sets, "hub").where(_similar(both, F.size("shingles"), F.size("hub_shingles")))
             .select(F.col("hub").alias("a"), F.col("node").alias("b")))
    found = connected_components(stars)

    hub_found = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    placed = saved(members.join(found, "node", "left").join(hub_found, "hub", "left").select(
        "hub", "node", F.coalesce("component", "node").alias("component"),
        (~F.coalesce("component", "node").eqNullSafe(F.coalesce("hub_component", "hub"))).alias("unsettled")), "placed-members")
    more = connected_components(_links_in_blocks(placed, sets)).select(
        F.col("node").alias("component"), F.col("component").alias("joined"))

    label = F.coalesce("joined", "component", "node")
    final = groups.select("d1", "d2", "node").join(found, "node", "left")
    final = (final.withColumn("component", F.coalesce("component", "node")).join(more, "component", "left")
             .select("d1", "d2", F.when(label < NO_ID, label).alias("component_id")))
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return sketches.select("id", "n", "d1", "d2").join(final, ["d1", "d2"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by shingles of two words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
