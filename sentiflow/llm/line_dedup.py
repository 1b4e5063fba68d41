"""Lines that recur across documents, found through a fixed-depth tree of line templates.

A text's lines are parsed like log messages. Long lines are also cut at sentence ends,
so that a passage inside a line is one too. Words with digits and the like become a
wildcard. The tree then sorts lines by their number of words and their leading words.
The remaining words of a line fall into a fixed number of fields; a field value that
several documents share at the same leaf is constant, others are variable. A line recurs when
enough documents have it, or share the same three quarters of its fields at its leaf. Documents with
equal or nearly equal texts count as one, so what only copies of a document share stays.

Most lines are alone at their leaf. So the texts are first parsed to count leaves, and of the lines
at leaves that too few documents reach, all but a few are dropped where they are parsed. Those few
have no effect, since each template is counted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.components import connected_components
from sentiflow.llm.key_filter import key_filter, may_have, possible_matches
from sentiflow.llm.saved import saved
from sentiflow.llm.text_sketch import nearly_equal, text_sketches
from sentiflow.llm.words import SPACE, mix, slices, split_words
from sentiflow.sources.tables import read_table

MIN_DOCUMENTS = 3
MIN_WORDS = 5
LEADING_WORDS = 3
FIELDS = 8
FIELD_BITS = 16
FIELDS_PER_NUMBER = 64 // FIELD_BITS
MIN_CONSTANT = 0.75
# Keys with more than this share of all lines are looked up in a broadcast table, which
# therefore has fewer rows than the share's inverse.
FREQUENT = 1 / 100_000

# For each number of fields, the smallest sets of them that make lines alike, as bits.
_ALIKE = [[sum(1 << k for k in kept) for kept in combinations(range(size), ceil(MIN_CONSTANT * size))] for size in range(1, FIELDS + 1)]
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True
_VARIABLE = np.zeros(256, bool)
_VARIABLE[list(b"0123456789@/=")] = True
_PLACE = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Lines:
    """The lines with words of a batch of texts, in order.

    ``at`` numbers the first line of each text (and all lines), ``starts`` and ``stops`` are
    byte ranges within ``data``, a line reaching up to the next one. ``fields`` has two numbers
    for each line, with the values of half of the fields each.
    """

    at: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    words: np.ndarray
    template: np.ndarray
    leaf: np.ndarray
    fields: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def parse_lines(texts: pa.Array) -> Lines:
    """Cut texts into lines and hash each line's template, its leaf in the tree and its fields."""
    w = split_words(texts)
    n = len(w.hashes)
    if not n:
        none = np.zeros(0, np.int64)
        return Lines(np.zeros(len(texts) + 1, np.int64), none, none, none, none, none, np.zeros((2, 0), np.int64), w.data, w.offsets)
    line_feeds = np.cumsum(w.data == 10, dtype=np.int64)[w.starts]
    # The last byte of the word before each word but the first.
    word_byte = np.maximum.accumulate(np.where(SPACE[w.data], 0, np.arange(len(w.data), dtype=np.int64)))
    last = word_byte[w.starts[1:] - 1]
    new = np.ones(n, bool)
    new[1:] = (np.diff(line_feeds) > 0) | _ENDS[w.data[last]]
    new[w.at[:-1][w.at[:-1] < n]] = True
    first = np.flatnonzero(new)
    words = np.diff(np.append(first, n))
    variable = np.logical_or.reduceat(_VARIABLE[w.data], w.starts)
    # A line of variable words alone has no constant part, so its values count.
    variable &= ~np.repeat(np.logical_and.reduceat(variable, first), words)
    place = (np.arange(n) - np.repeat(first, words)).astype(np.uint64)
    # Sums over runs of words; each word is mixed with its place in the line.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(np.where(variable, np.uint64(1), w.hashes) + place * _PLACE))])
    template = mix(sums[first + words] - sums[first] + words.astype(np.uint64))
    lead = np.minimum(words, LEADING_WORDS)
    leaf = mix(sums[first + lead] - sums[first] + words.astype(np.uint64) * _PLACE)
    rest, fields = words - lead, np.zeros((FIELDS // FIELDS_PER_NUMBER, len(first)), np.uint64)
    count = np.where(words >= MIN_WORDS, np.minimum(FIELDS, rest), 0)
    for k in range(FIELDS):
        used = count > k
        a, b = ((first + lead)[used] + i * rest[used] // count[used] for i in (k, k + 1))
        number, part = divmod(k, FIELDS_PER_NUMBER)
        fields[number, used] |= (mix(sums[b] - sums[a]) >> np.uint64(64 - FIELD_BITS)) << np.uint64(FIELD_BITS * part)
    at = np.searchsorted(first, w.at)
    starts = w.starts[first]
    stops = np.append(starts[1:], len(w.data))
    own = np.repeat(np.arange(len(texts)), np.diff(at))
    return Lines(at, starts, np.minimum(stops, w.offsets[own + 1]), words, template.view(np.int64), leaf.view(np.int64),
                 fields.view(np.int64), w.data, w.offsets)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, whole.column("text")):
            found = parse_lines(batch.column("text"))
            own = np.repeat(np.arange(batch.num_rows), np.diff(found.at))
            place = np.arange(len(own)) - found.at[own]
            # Short lines recur by chance, so each counts together with the line before it, and with the one after it.
            hashes, short = found.template.view(np.uint64), np.flatnonzero(found.words < MIN_WORDS)
            line = [np.flatnonzero(found.words >= MIN_WORDS)]
            template = [hashes[line[0]]]
            for step in (-1, 1):
                near = short[(short + step >= 0) & (short + step < len(own))]
                near = near[own[near + step] == own[near]]
                line.append(near)
                template.append(mix(hashes[near] + mix(hashes[near + step] + np.uint64(step + 2))))
            line, template = np.concatenate(line), np.concatenate(template).view(np.int64)
            own, place = own[line], place[line]
            first = np.zeros(len(own), bool)
            first[np.unique(template ^ mix(own.astype(np.uint64)).view(np.int64), return_index=True)[1]] = True
            # Long lines meet at their leaf, short ones only in their exact form.
            key = np.where(found.words[line] >= MIN_WORDS, found.leaf[line], template)
            take = pa.array(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(take), batch.column("text_hash").take(take), pa.array(place, pa.int32()),
                 pa.array(first), pa.array(key), pa.array(template), pa.array(found.leaf[line]), *map(pa.array, found.fields[:, line]),
                 pa.array(found.words[line], pa.int32())],
                ["id", "text_hash", "place", "first", "key", "template", "leaf", "fields", "more_fields", "words"])


def _parse_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of each different line of a text."""
    for lines in _parse(batches):
        yield lines.filter(lines.column("first")).select(["key"])


def _with_known(lines: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """The ``lines`` whose ``column`` is in ``known``, a saved table of distinct ``column, n``.

    A frequent value would send all its lines to one task, so those are looked up in a broadcast
    table, and their lines are dealt at random.
    """
    limit = (known.agg(F.sum("n")).first()[0] or 0) * FREQUENT
    frequent = F.broadcast(known.where(F.col("n") > limit).select(F.col(column).alias("frequent")))
    rare = known.where(F.col("n") <= limit).select(F.col(column).alias("rare"))
    marked = lines.join(frequent, F.col(column) == F.col("frequent"), "left")
    dealt = F.when(F.col("frequent").isNull(), F.col(column)).otherwise(F.xxhash64("id", "text_hash", "place"))
    return marked.join(rare, dealt == F.col("rare"), "left").where("frequent IS NOT NULL OR rare IS NOT NULL").select(*lines.columns)


def _candidates(lines: DataFrame, min_documents: int) -> DataFrame:
    """``template, n, shape`` of the lines that enough rows have, copies included, ``n`` being the number of rows.

    ``shape`` is a constant part that a template shares with others, and it can have several;
    one row without a shape says that the template itself is frequent.
    """
    kinds = lines.where("first").groupBy("template").agg(
        F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("leaf", "fields", "more_fields", "words")))
    kinds = saved(kinds, "line-templates")
    exact = kinds.where(F.col("n") >= min_documents).select("template", "n", F.lit(None).cast("long").alias("shape"))
    long = kinds.where(F.col("words") >= MIN_WORDS)
    leaves = long.groupBy("leaf").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
    leaves = leaves.where((F.col("n") >= min_documents) & (F.col("least") < min_documents)).select("leaf")
    values = saved(long.join(leaves, "leaf"), "line-fields").select(
        "template", "leaf", "n", F.least(F.lit(FIELDS), F.col("words") - LEADING_WORDS).alias("size"), F.posexplode(F.array(*(
            F.shiftright(c, FIELD_BITS * k).bitwiseAND(F.lit((1 << FIELD_BITS) - 1))
            for c in ("fields", "more_fields") for k in range(FIELDS_PER_NUMBER)))).alias("field", "value")
    ).where("field < size")
    constant = (values.groupBy("leaf", "field", "value").agg(F.sum("n").alias("shared"))
                .where(F.col("shared") >= min_documents).drop("shared"))
    alike = F.element_at(F.array(*(F.array(*map(F.lit, sets)) for sets in _ALIKE)), F.col("size"))
    general = (values.join(constant, ["leaf", "field", "value"]).groupBy("template", "leaf", "n", "size")
               .agg(F.array_sort(F.collect_list(F.struct("field", "value"))).alias("constant"),
                    F.expr("bit_or(shiftleft(1, field))").alias("bits"))
               .where(F.size("constant") >= MIN_CONSTANT * F.col("size"))
               .select("template", "leaf", "n", "constant", F.explode(F.filter(alike, lambda a: a.bitwiseAND(F.col("bits")) == a)).alias("kept"))
               .select("template", "n", F.xxhash64("leaf", F.expr("filter(constant, c -> getbit(kept, c.field) = 1)")).alias("shape")))
    # A shape of a single template says no more than the template.
    shared = general.groupBy("shape").agg(F.sum("n").alias("shared"), F.count("*").alias("templates")).where(
        (F.col("shared") >= min_documents) & (F.col("templates") > 1))
    return exact.unionByName(general.join(shared, "shape").select("template", "n", "shape"))


def _same_row(other: str) -> Column:
    return (F.col("text_hash") == F.col(f"{other}_hash")) & F.col("id").eqNullSafe(F.col(f"{other}_id"))


def _text_groups(texts: DataFrame, marked: DataFrame) -> DataFrame:
    """``group_id, group_hash, group``: one row for each text with marked lines. Nearly equal texts share a ``group``.

    Their similarity is estimated from sketches, so no text is shuffled. Each text is compared with
    the first and the last one of every bucket that it shares with others.
    """
    own = saved(marked.groupBy(F.col("text_hash").alias("group_hash")).agg(F.min("id").alias("group_id")), "marked-texts")
    sketches = saved(text_sketches(texts, key_filter(own, "group_hash")).join(own, _same_row("group"))
                     .select(F.col("text_hash").alias("node"), "sketch", "bands").dropDuplicates(["node"]), "text-sketches")
    buckets = sketches.select("node", F.explode("bands").alias("bucket"))
    ends = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pairs = (buckets.join(ends, "bucket").select("node", F.explode(F.array("low", "high")).alias("other"))
             .where("node != other").distinct())
    other = sketches.select(F.col("node").alias("other"), F.col("sketch").alias("other_sketch"))
    links = pairs.join(sketches.select("node", "sketch"), "node").join(other, "other").where(nearly_equal("sketch", "other_sketch"))
    found = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    return own.join(found, F.col("node") == F.col("group_hash"), "left").select(
        "group_id", "group_hash", F.coalesce("component", "group_hash").alias("group"))


def _recurring(marked: DataFrame, groups: DataFrame, candidates: DataFrame, min_documents: int) -> DataFrame:
    """The templates that stand in at least ``min_documents`` different groups of texts, exactly or in their constant part."""
    pairs = saved(marked.join(groups, _same_row("group")).select("template", "group").distinct(), "line-groups")
    counts = pairs.groupBy("template").agg(F.count("*").alias("n"))
    frequent = counts.where(F.col("n") >= min_documents).select("template")
    shapes = candidates.where("shape is not null")
    # A shape of a frequent template recurs with it, so only the few groups of rare templates are counted by shape.
    rare = pairs.join(counts.where(F.col("n") < min_documents), "template").join(shapes, "template")
    known = (rare.select("shape", "group").distinct().groupBy("shape").agg(F.count("*").alias("n"))
             .where(F.col("n") >= min_documents).select("shape"))
    known = known.unionByName(shapes.join(frequent, "template").select("shape")).distinct()
    return frequent.unionByName(shapes.join(known, "shape").select("template")).distinct()


def dropped_lines(words: np.ndarray, recurring: np.ndarray) -> np.ndarray:
    """Which lines of a text to drop, from their numbers of words and whether they recur.

    Lines of fewer than ``MIN_WORDS`` words recur by chance, so they go only in a run of
    recurring lines that has a longer one.
    """
    # A run has the number of the line before it.
    run = np.cumsum(~recurring)
    return recurring & (np.bincount(run, recurring & (words >= MIN_WORDS)) > 0)[run]


def without_lines(texts: pa.Array, places: list[list[int]]) -> list[tuple[str, int]]:
    """Each text without its recurring lines, which ``places`` numbers, and how many were dropped."""
    found, out = parse_lines(texts), []
    for i, own in enumerate(places):
        a, b = found.at[i], found.at[i + 1]
        recurring = np.zeros(b - a, bool)
        recurring[own] = True
        drop = dropped_lines(found.words[a:b], recurring)
        if drop.any():
            keep = np.ones(found.offsets[i + 1] - found.offsets[i], bool)
            for s, e in zip(found.starts[a:b][drop], found.stops[a:b][drop], strict=True):
                keep[s - found.offsets[i]:e - found.offsets[i]] = False
            out.append((found.data[found.offsets[i]:found.offsets[i + 1]][keep].tobytes().decode(), int(drop.sum())))
        else:
            out.append((texts[i].as_py(), 0))
    return out


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The input's rows as ``record``, with ``text`` (without recurring lines) and ``n_dropped``.

    A line recurs when at least ``min_documents`` documents have its template; A to Z count
    as small letters. Rows with equal or nearly equal texts (about 80 % of their runs of five
    words in common) count as one document. Null and empty texts stay as they are. An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("record"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"]]).add("text_hash", "long").add("place", "integer").add("first", "boolean")
    schema = schema.add("template", "long").add("leaf", "long").add("fields", "long").add("more_fields", "long").add("words", "integer")
    filled = texts.where("text is not null")
    keys = saved(filled.mapInArrow(_parse_keys, "key long").groupBy("key").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= min_documents), "line-keys")
    known = key_filter(keys, "key")

    def parse_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _parse(batches):
            yield found.filter(may_have(known, found.column("key"))).drop_columns(["key"])

    lines = saved(filled.mapInArrow(parse_known, schema), "lines")
    candidates = saved(_candidates(lines, min_documents), "line-candidates")
    templates = saved(candidates.select("template", "n").distinct(), "line-candidates")
    marked = saved(_with_known(lines.select("id", "text_hash", "place", "template"), "template", templates), "marked-lines")
    recurring = _recurring(marked, _text_groups(texts, marked), candidates, min_documents)
    recurring = saved(recurring.join(templates, "template"), "recurring-lines")
    marks = (_with_known(possible_matches(marked, "template", recurring), "template", recurring).groupBy("id", "text_hash")
             .agg(F.collect_set("place").alias("places")).withColumnsRenamed({"id": "mark_id", "text_hash": "mark_hash"}))

    @F.arrow_udf("struct<text:string,n_dropped:int>")
    def cleaned(texts: pa.Array, places: pa.Array) -> pa.Array:
        done = []
        for part in slices(pa.RecordBatch.from_arrays([texts, places], ["text", "places"]), texts):
            out = [(t, 0) for t in part.column("text").to_pylist()]
            marked = np.flatnonzero(part.column("places").is_valid())
            own = part.take(pa.array(marked))
            for i, found in zip(marked, without_lines(own.column("text"), own.column("places").to_pylist()), strict=True):
                out[i] = found
            done.append(pa.StructArray.from_arrays([pa.array([t for t, _ in out], pa.string()), pa.array([n for _, n in out], pa.int32())],
                                                   ["text", "n_dropped"]))
        return pa.concat_arrays(done)

    joined = rows.join(marks, _same_row("mark"), "left")
    return joined.select("record", cleaned(F.col("record")[text_col], "places").alias("c")).select("record", "c.text", "c.n_dropped")


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    found = drop_recurring_lines(read_table(spark, tables_dir, "documents"))
    return found.select("record.doc_id", "text", "n_dropped")
