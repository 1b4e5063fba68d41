"""Monitoring and reading the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions.payload import STATUS_OK
from sentiflow.functions.text import all_tokens
from sentiflow.operators import messages as msg
from sentiflow.operators.ordered import DEFAULT_BUCKET_WIDTH, range_bucket, scan_in_order
from sentiflow.settings import topic_name
from sentiflow.sources import tables

TRAIN_TOPIC = topic_name("train")
TEST_TOPIC = topic_name("test")


def _records(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    m = tables.messages(spark, tables_dir)
    if topic is not None:
        m = msg.in_topic(m, topic)
    return msg.distinct_records(m)


def _classified(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    return msg.classify_records(_records(spark, tables_dir, topic))


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and number of examples of every distinct record.

    Payloads are judged where they are read, so only these small columns are shuffled to drop copies.
    """
    c = msg.classify_records(tables.messages(spark, tables_dir))
    return msg.distinct_records(c.select(*msg.RECORD_KEY, "status", F.col("n_examples").cast("int")))


def parse_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every distinct record and the number of examples it carries.

    Columns: topic, partition, offset, status, n_examples.
    """
    return _statuses(spark, tables_dir)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per topic and reason, with their share of the topic's records.

    Columns: topic, status, n_rejected, share.
    """
    c = _statuses(spark, tables_dir)
    per = c.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("n_rejected"))
    total = F.sum("n_rejected").over(Window.partitionBy("topic"))
    return (per.withColumn("share", F.col("n_rejected") / total)
            .filter(F.col("status") != STATUS_OK))


def peek_messages(spark: SparkSession, tables_dir: str, topic: str = TRAIN_TOPIC,
                  partition: int = 0, start: int = 0, k: int = 10) -> DataFrame:
    """The first ``k`` records at or after ``start`` in one topic partition, with payloads.

    Columns: offset, key (as text), ts, sentences, labels, label_ids.
    """
    m = tables.messages(spark, tables_dir)
    m = m.filter((F.col("topic") == topic) & (F.col("partition") == partition)
                 & (F.col("offset") >= start))
    first = msg.distinct_records(m).orderBy("offset").limit(k)
    c = msg.classify_records(first)
    return c.select("offset", msg.decode_key().alias("key"), "ts", "sentences", "labels", "label_ids")


def fetch_batch(spark: SparkSession, tables_dir: str, topic: str = TEST_TOPIC,
                idx: int = 100) -> DataFrame:
    """Per partition, the first record at or after offset ``idx`` (gaps skip forward).

    Columns: partition, offset, sentences, labels, label_ids.
    """
    m = tables.messages(spark, tables_dir)
    m = m.filter((F.col("topic") == topic) & (F.col("offset") >= idx))
    first = m.groupBy("topic", "partition").agg(F.min("offset").alias("offset"))
    rec = msg.distinct_records(m.join(first, ["topic", "partition", "offset"], "left_semi"))
    c = msg.classify_records(rec)
    return c.select("partition", "offset", "sentences", "labels", "label_ids")


def take_batches(spark: SparkSession, tables_dir: str, topic: str = TRAIN_TOPIC, n: int = 250,
                 width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The first ``n`` distinct records of each partition, numbered as batches.

    Columns: partition, batch_id, offset.
    """
    rec = _records(spark, tables_dir, topic).select("topic", "partition", "offset")
    numbered = msg.number_records(rec, "batch_id", width)
    return numbered.filter(F.col("batch_id") < n).select("partition", "batch_id", "offset")


def replay_epochs(spark: SparkSession, tables_dir: str, topic: str = TRAIN_TOPIC,
                  partition: int = 0, epochs: int = 3, n: int = 250,
                  width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """A multi-epoch pass over the first ``n`` records of one partition.

    Columns: epoch, batch_id, offset, step = epoch * m + batch_id, m being the
    number of batches in one epoch.
    """
    rec = _records(spark, tables_dir, topic).filter(F.col("partition") == partition)
    numbered = msg.number_records(rec.select("topic", "partition", "offset"), "batch_id", width)
    one_pass = numbered.filter(F.col("batch_id") < n)
    m = one_pass.select(F.count(F.lit(1))).scalar()
    out = one_pass.select(F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"),
                          "batch_id", "offset")
    return out.select(F.col("epoch").cast("int"), "batch_id", "offset",
                      (F.col("epoch") * m + F.col("batch_id")).cast("long").alias("step"))


def message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct records, offset range and time range per topic partition.

    Copies are first counted per record (shuffled by the full record key), then
    rolled up per partition with map-side partial aggregation, so a partition
    holding most of the log never sends all its offsets to one task.
    """
    m = tables.messages(spark, tables_dir)
    per_record = m.groupBy(*msg.RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("ts").alias("ts_min"), F.max("ts").alias("ts_max"))
    return per_record.groupBy("topic", "partition").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("ts_min").alias("first_ts"), F.max("ts_max").alias("last_ts"))


def offset_gaps(spark: SparkSession, tables_dir: str, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Gaps between consecutive distinct offsets of each partition.

    Columns: topic, partition, after_offset, next_offset, missing. A partition
    starting above 0 gives a row with after_offset -1.
    """
    rec = _records(spark, tables_dir).select("topic", "partition", "offset")
    prev = msg.with_prev_record(rec, {"prev_offset": "offset"}, "has_prev", width)
    after = F.when(F.col("has_prev"), F.col("prev_offset")).otherwise(F.lit(-1).cast("long"))
    gaps = prev.select("topic", "partition", after.alias("after_offset"),
                       F.col("offset").alias("next_offset"))
    gaps = gaps.withColumn("missing", F.col("next_offset") - F.col("after_offset") - 1)
    return gaps.filter(F.col("missing") > 0)


def producer_retries(spark: SparkSession, tables_dir: str, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Records that repeat the previous record's key and value (producer retries).

    Columns: topic, partition, offset, original_offset (first record of the run).
    """
    rec = _records(spark, tables_dir).select("topic", "partition", "offset", "key", "value")
    prev = msg.with_prev_record(rec, {"prev_key": "key", "prev_value": "value"}, "has_prev", width)
    repeat = (F.col("has_prev") & F.col("value").isNotNull()
              & F.col("value").eqNullSafe(F.col("prev_value")) & F.col("key").eqNullSafe(F.col("prev_key")))
    flagged = prev.select("topic", "partition", "offset", repeat.alias("is_repeat"))
    flagged = flagged.withColumn("_start", F.when(~F.col("is_repeat"), F.col("offset")))
    runs = scan_in_order(flagged, msg.PARTITION_KEY, ["offset"], range_bucket("offset", width),
                         max_before={"_start_before": "_start"})
    return (runs.filter(F.col("is_repeat"))
            .select("topic", "partition", "offset", F.col("_start_before").alias("original_offset")))


def _with_prior_max_ts(rec: DataFrame, width: int) -> DataFrame:
    return scan_in_order(rec, msg.PARTITION_KEY, ["offset"], range_bucket("offset", width),
                         max_before={"prior_max_ts": "ts"})


def late_records(spark: SparkSession, tables_dir: str, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Records created earlier than some record before them in the same partition.

    Columns: topic, partition, offset, ts, lateness_seconds (prior maximum ts - ts).
    """
    rec = _records(spark, tables_dir).select("topic", "partition", "offset", "ts")
    scanned = _with_prior_max_ts(rec, width)
    late = scanned.filter(F.col("ts") < F.col("prior_max_ts"))
    lateness = (F.unix_micros("prior_max_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return late.select("topic", "partition", "offset", "ts", lateness.alias("lateness_seconds"))


def hour_of(ts: str = "ts"):
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def records_per_hour(spark: SparkSession, tables_dir: str, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Records and late records per topic and UTC hour of create time.

    Columns: topic, hour, n_records, n_late.
    """
    rec = _records(spark, tables_dir).select("topic", "partition", "offset", "ts")
    scanned = _with_prior_max_ts(rec, width)
    late = F.coalesce(F.col("ts") < F.col("prior_max_ts"), F.lit(False))
    return scanned.groupBy("topic", hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(late.cast("long")).alias("n_late"))


def key_sequence_breaks(spark: SparkSession, tables_dir: str,
                        width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Keyed records whose batch number neither follows the previous keyed record's nor is 0.

    Columns: topic, partition, offset, prev_batch, batch. A key that is not a
    decimal number gives batch null and always counts as a break.
    """
    rec = _records(spark, tables_dir).filter(F.col("key").isNotNull())
    rec = rec.select("topic", "partition", "offset", msg.batch_number().alias("batch"))
    prev = msg.with_prev_record(rec, {"prev_batch": "batch"}, "has_prev", width)
    follows = (F.col("batch") == F.col("prev_batch") + 1) | (F.col("batch") == 0)
    brk = F.col("has_prev") & (F.col("batch").isNull() | ~F.coalesce(follows, F.lit(False)))
    return prev.filter(brk).select("topic", "partition", "offset", "prev_batch", "batch")


def stream_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per topic and label id over accepted records (null id its own group)."""
    ex = msg.unpack_examples(_classified(spark, tables_dir))
    return ex.groupBy("topic", "label_id").agg(F.count(F.lit(1)).alias("n"))


def batch_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records per topic and number of examples they carry."""
    c = _classified(spark, tables_dir)
    # Counting accepted records per group, instead of filtering on the status
    # first, keeps the payload check in one place of the plan.
    per = c.groupBy("topic", F.col("n_examples").cast("int").alias("n_examples")).agg(
        F.sum((F.col("status") == STATUS_OK).cast("long")).alias("n_records"))
    return per.filter(F.col("n_records") > 0)


def approx_distinct_texts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct texts per topic (HyperLogLog++), with the exact count of texts.

    Columns: topic, approx_distinct, n_texts.
    """
    ex = msg.unpack_examples(_classified(spark, tables_dir)).filter(F.col("text").isNotNull())
    return ex.groupBy("topic").agg(
        F.approx_count_distinct("text", rsd).cast("double").alias("approx_distinct"),
        F.count(F.lit(1)).alias("n_texts"))


def approx_top_tokens(spark: SparkSession, tables_dir: str, topic: str = TRAIN_TOPIC,
                      min_share: float = 0.01) -> DataFrame:
    """Tokens making up at least ``min_share`` of all token occurrences of a topic's texts.

    Columns: token, approx_n, n_total. Counts are combined map-side before the
    shuffle, so the pass costs one aggregation whatever the skew.
    """
    ex = msg.unpack_examples(_classified(spark, tables_dir, topic)).filter(F.col("text").isNotNull())
    toks = ex.select(F.explode(all_tokens("text")).alias("token"))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= F.lit(min_share) * total)
            .select("token", F.col("n").cast("double").alias("approx_n"),
                    total.cast("long").alias("n_total")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating the
# results of the jobs above; the tests compare each job with its statement.

COUNTS_PER_PARTITION_SQL = """
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM messages GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
l AS (SELECT topic, "partition", "offset",
             coalesce(lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset"), -1) AS prev
      FROM r)
SELECT topic, "partition", prev AS after_offset, "offset" AS next_offset,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev - 1 > 0
"""

PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
           FROM messages),
l AS (SELECT *, lag(key) OVER w AS pk, lag(value) OVER w AS pv, row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")),
f AS (SELECT *, coalesce(rn > 1 AND value IS NOT NULL AND value = pv
                         AND key IS NOT DISTINCT FROM pk, false) AS rep FROM l),
g AS (SELECT *, max(CASE WHEN NOT rep THEN "offset" END) OVER (
          PARTITION BY topic, "partition" ORDER BY "offset"
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start FROM f)
SELECT topic, "partition", "offset", run_start AS original_offset FROM g WHERE rep
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", ts FROM messages),
l AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM r)
SELECT topic, "partition", "offset", ts, (epoch_us(pm) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM l WHERE ts < pm
"""

RECORDS_PER_HOUR_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", ts FROM messages),
l AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM r)
SELECT topic, make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour,
       count(*) AS n_records, count(*) FILTER (WHERE ts < pm) AS n_late
FROM l GROUP BY ALL
"""

KEY_SEQUENCE_BREAKS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key
           FROM messages WHERE key IS NOT NULL),
b AS (SELECT *, CASE WHEN regexp_full_match(decode(key), '[0-9]{1,18}')
                     THEN CAST(decode(key) AS BIGINT) END AS batch FROM r),
l AS (SELECT *, lag(batch) OVER w AS prev_batch, row_number() OVER w AS rn
      FROM b WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset", prev_batch, batch FROM l
WHERE rn > 1 AND (batch IS NULL OR NOT coalesce(batch = prev_batch + 1 OR batch = 0, false))
"""

FIRST_RECORDS_PER_PARTITION_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset" FROM messages WHERE topic = 'coursefb.main.train'),
n AS (SELECT "partition", row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS batch_id,
             "offset" FROM r)
SELECT "partition", batch_id, "offset" FROM n WHERE batch_id < 250
"""

EPOCH_REPLAY_SQL = """
WITH r AS (SELECT DISTINCT "offset" FROM messages
           WHERE topic = 'coursefb.main.train' AND "partition" = 0),
n AS (SELECT row_number() OVER (ORDER BY "offset") AS rn, "offset" FROM r),
p AS (SELECT rn - 1 AS batch_id, "offset" FROM n WHERE rn <= 250),
m AS (SELECT count(*) AS m FROM p),
e AS (SELECT range AS epoch FROM range(3))
SELECT CAST(e.epoch AS INTEGER) AS epoch, p.batch_id, p."offset", e.epoch * m.m + p.batch_id AS step
FROM p, e, m
"""

# Status of every distinct record: ``status`` and ``n`` (examples of an accepted
# record), with the parsed payload ``js`` and field types for later steps.
RECORD_STATUS_CTE = """
WITH rec_d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
rec_txt AS (SELECT *, try(decode(value)) AS txt FROM rec_d),
rec_js AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CAST(txt AS JSON) END AS js FROM rec_txt),
rec_types AS (SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS obj,
             json_type(js, '$.sentences') AS t_s, json_type(js, '$.labels') AS t_l,
             json_type(js, '$.label_ids') AS t_i FROM rec_js),
rec_elems AS (SELECT *,
        coalesce(list_bool_and(list_transform(json_extract(js, '$.sentences[*]'),
                 lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), true) AS ok_s,
        coalesce(list_bool_and(list_transform(json_extract(js, '$.labels[*]'),
                 lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), true) AS ok_l,
        coalesce(list_bool_and(list_transform(json_extract(js, '$.label_ids[*]'),
                 lambda x: json_type(x) = 'NULL' OR (json_type(x) IN ('BIGINT', 'UBIGINT')
                                                      AND try_cast(CAST(x AS VARCHAR) AS INTEGER) IS NOT NULL))),
                 true) AS ok_i
      FROM rec_types),
rec_checks AS (SELECT *,
        (t_s IS NOT NULL AND t_s <> 'NULL' AND (t_s <> 'ARRAY' OR NOT ok_s))
        OR (t_l IS NOT NULL AND t_l <> 'NULL' AND (t_l <> 'ARRAY' OR NOT ok_l))
        OR (t_i IS NOT NULL AND t_i <> 'NULL' AND (t_i <> 'ARRAY' OR NOT ok_i)) AS wrong,
        coalesce(t_s, 'NULL') = 'NULL' OR coalesce(t_l, 'NULL') = 'NULL' OR coalesce(t_i, 'NULL') = 'NULL' AS missing
      FROM rec_elems),
rec_status AS (SELECT *,
        CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
             WHEN txt IS NULL THEN 'not_utf8'
             WHEN NOT obj OR wrong THEN 'malformed'
             WHEN missing THEN 'missing_field'
             WHEN json_array_length(js, '$.sentences') <> json_array_length(js, '$.labels')
               OR json_array_length(js, '$.labels') <> json_array_length(js, '$.label_ids') THEN 'unequal_lengths'
             ELSE 'ok' END AS status
      FROM rec_checks),
rs AS (SELECT *, CASE WHEN status = 'ok' THEN CAST(json_array_length(js, '$.sentences') AS INTEGER) ELSE 0 END AS n
       FROM rec_status),
ex AS (SELECT topic, "partition", "offset", ts, CAST(i AS INTEGER) AS position,
              json_extract_string(js, '$.sentences[' || i || ']') AS text,
              json_extract_string(js, '$.labels[' || i || ']') AS label,
              CAST(json_extract_string(js, '$.label_ids[' || i || ']') AS INTEGER) AS label_id
       FROM (SELECT *, unnest(range(n)) AS i FROM rs WHERE status = 'ok'))
"""

RECORD_STATUS_SQL = RECORD_STATUS_CTE + """
SELECT topic, "partition", "offset", status, n AS n_examples FROM rs
"""

REJECTS_PER_TOPIC_SQL = RECORD_STATUS_CTE + """,
c AS (SELECT topic, status, count(*) AS n_rejected FROM rs GROUP BY ALL)
SELECT topic, status, n_rejected, n_rejected / sum(n_rejected) OVER (PARTITION BY topic) AS share
FROM c QUALIFY status <> 'ok'
"""

ACCEPTED_BATCH_SIZES_SQL = RECORD_STATUS_CTE + """
SELECT topic, n AS n_examples, count(*) AS n_records FROM rs WHERE status = 'ok' GROUP BY ALL
"""

LOG_CLASS_MIX_SQL = RECORD_STATUS_CTE + """
SELECT topic, label_id, count(*) AS n FROM ex GROUP BY ALL
"""

FIRST_TEN_RECORDS_SQL = RECORD_STATUS_CTE + """,
a AS (SELECT *, status NOT IN ('empty', 'not_utf8', 'malformed') AS readable FROM rs
      WHERE topic = 'coursefb.main.train' AND "partition" = 0 AND "offset" >= 0
      ORDER BY "offset" LIMIT 10)
SELECT "offset", decode(key) AS key, ts,
       CASE WHEN readable AND t_s = 'ARRAY' THEN json_extract_string(js, '$.sentences[*]') END AS sentences,
       CASE WHEN readable AND t_l = 'ARRAY' THEN json_extract_string(js, '$.labels[*]') END AS labels,
       CASE WHEN readable AND t_i = 'ARRAY' THEN
            list_transform(json_extract_string(js, '$.label_ids[*]'), lambda x: CAST(x AS INTEGER)) END AS label_ids
FROM a
"""

FIRST_RECORD_AT_OR_AFTER_SQL = RECORD_STATUS_CTE + """,
a AS (SELECT *, status NOT IN ('empty', 'not_utf8', 'malformed') AS readable,
             row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS rk
      FROM rs WHERE topic = 'coursefb.main.test' AND "offset" >= 100)
SELECT "partition", "offset",
       CASE WHEN readable AND t_s = 'ARRAY' THEN json_extract_string(js, '$.sentences[*]') END AS sentences,
       CASE WHEN readable AND t_l = 'ARRAY' THEN json_extract_string(js, '$.labels[*]') END AS labels,
       CASE WHEN readable AND t_i = 'ARRAY' THEN
            list_transform(json_extract_string(js, '$.label_ids[*]'), lambda x: CAST(x AS INTEGER)) END AS label_ids
FROM a WHERE rk = 1
"""

# Tokens of accepted train-topic texts with at least 1% of all occurrences;
# this job counts exactly, so its counts are the exact ones.
FREQUENT_TRAIN_TOKENS_SQL = RECORD_STATUS_CTE + r""",
tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r]+')) AS token FROM ex
        WHERE topic = 'coursefb.main.train' AND text IS NOT NULL),
c AS (SELECT token, count(*) AS n FROM tok GROUP BY token),
tot AS (SELECT sum(n) AS total FROM c)
SELECT token, CAST(n AS DOUBLE) AS approx_n, CAST(total AS BIGINT) AS n_total
FROM c, tot WHERE n >= 0.01 * total
"""
