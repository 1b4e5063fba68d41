"""Jobs over the labelled examples: checks, de-duplication, leakage and class mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import class_name, normalized_label, normalized_text, valid_class
from sentiflow.operators import examples as ex
from sentiflow.operators.batching import index_rows as _index_rows
from sentiflow.operators.batching import shuffle_rows
from sentiflow.session import run_dir
from sentiflow.settings import CLASS_NAMES
from sentiflow.sources import tables
from sentiflow.sources.example_store import merge_examples, read_examples


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.distinct_examples(tables.feedback(spark, tables_dir))


def validate_feedback(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every distinct example; write the failing ones with one reason and the clean ones.

    Returns the quarantine table: example_id, split, reason (null_text, blank_text,
    bad_label_id, null_label, label_mismatch; the first that applies).
    """
    out_dir = out_dir or run_dir(spark, "validate_feedback")
    checked = ex.check_reason(_distinct(spark, tables_dir)).cache()
    try:
        checked.filter(F.col("reason").isNotNull()).select("example_id", "split", "reason") \
            .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
        checked.filter(F.col("reason").isNull()).drop("reason") \
            .write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/clean")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{out_dir}/quarantine")


def label_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: examples, null labels, bad label ids, variant label forms and mismatches."""
    d = _distinct(spark, tables_dir)
    norm = normalized_label("label")
    is_canonical = norm.isin(*CLASS_NAMES)
    return d.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("label").isNull().cast("long")).alias("null_label"),
        F.sum((~valid_class("label_id")).cast("long")).alias("bad_label_id"),
        F.sum((F.col("label").isNotNull() & is_canonical & (F.col("label") != norm)).cast("long"))
        .alias("variant_form"),
        F.sum((F.col("label").isNotNull() & valid_class("label_id")
               & (norm != class_name("label_id"))).cast("long")).alias("mismatch"),
    )


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts held by two or more examples, with how many splits and label ids they carry.

    Counts and the small sets of splits and label ids are combined map-side, so
    a text repeated many times reaches its reducer as one partial row per task.
    """
    d = _distinct(spark, tables_dir).filter(F.col("text").isNotNull())
    out = d.groupBy("text").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.size(F.collect_set("split")).cast("long").alias("n_splits"),
        F.size(F.collect_set("label_id")).cast("long").alias("n_label_ids"))
    return out.filter(F.col("n_examples") >= 2)


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation and test examples whose text also occurs in the train split.

    One aggregation by text finds texts present in train and counts the other
    splits' examples per text (null text is its own group and never matches);
    a second, global aggregation adds them up. No join of examples against
    examples is needed, and a text repeated many times is combined map-side.
    """
    d = _distinct(spark, tables_dir)
    has_text = F.col("text").isNotNull()
    per_text = d.groupBy("text").agg(
        F.max(has_text & (F.col("split") == "train")).alias("in_train"),
        F.sum((F.col("split") == "val").cast("long")).alias("n_val"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test"))
    leaked = F.col("in_train")
    totals = per_text.agg(
        F.coalesce(F.sum("n_val"), F.lit(0)).alias("val_n"),
        F.coalesce(F.sum(F.when(leaked, F.col("n_val"))), F.lit(0)).alias("val_in"),
        F.coalesce(F.sum("n_test"), F.lit(0)).alias("test_n"),
        F.coalesce(F.sum(F.when(leaked, F.col("n_test"))), F.lit(0)).alias("test_in"))
    rows = totals.select(F.explode(F.array(
        F.struct(F.lit("val").alias("split"), F.col("val_n").alias("n"), F.col("val_in").alias("n_in_train")),
        F.struct(F.lit("test").alias("split"), F.col("test_n").alias("n"), F.col("test_in").alias("n_in_train")),
    )).alias("r")).select("r.*")
    return rows.select(
        "split", F.col("n").cast("long"), F.col("n_in_train").cast("long"),
        F.coalesce(F.try_divide(F.col("n_in_train").cast("double"), F.col("n").cast("double")),
                   F.lit(0.0)).alias("share"))


def normalized_text_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized texts (NFC, lower case, collapsed white space) shared by several raw texts.

    Columns: norm_text, n_variants (distinct raw texts), n_examples.
    """
    d = _distinct(spark, tables_dir).filter(F.col("text").isNotNull())
    per_raw = d.groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    normed = per_raw.withColumn("norm_text", normalized_text("text"))
    out = normed.groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_examples"))
    return out.filter(F.col("n_variants") >= 2)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per split and label id (null and unknown ids included) with their share."""
    d = _distinct(spark, tables_dir)
    per = d.groupBy("split", "label_id").agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each split's most common class (lowest id on ties) and its share of labelled examples."""
    d = ex.labelled_examples(tables.feedback(spark, tables_dir))
    per = d.groupBy("split", "label_id").agg(F.count(F.lit(1)).alias("c"))
    best = F.max_by(F.struct("label_id", "c"), F.struct("c", -F.col("label_id")))
    out = per.groupBy("split").agg(F.sum("c").alias("n"), best.alias("b"))
    return out.select("split", F.col("n").cast("long"), F.col("b.label_id").alias("majority_class"),
                      (F.col("b.c") / F.col("n")).alias("majority_share"))


def dedupe_feedback(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the export into an examples table keyed by example_id, partitioned by split.

    Merging the same input again changes nothing; the merged table is returned.
    """
    table_path = table_path or run_dir(spark, "examples_table")
    merge_examples(spark, tables.feedback(spark, tables_dir), table_path)
    return read_examples(spark, table_path)


def index_rows(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Dense 0-based position of each distinct example of a split in example_id order."""
    d = ex.distinct_examples(ex.select_split(tables.feedback(spark, tables_dir), split).select("example_id"))
    return _index_rows(d, "example_id", "row_idx")


def shuffle_split(spark: SparkSession, tables_dir: str, split: str = "test", seed: int = 42) -> DataFrame:
    """A seeded random order of a split's distinct examples as dense positions."""
    d = ex.distinct_examples(ex.select_split(tables.feedback(spark, tables_dir), split).select("example_id"))
    return shuffle_rows(d, seed, "example_id", "row_idx")


# Reference SQL (DuckDB dialect, tables as views under their names) of the jobs above.

QUARANTINE_REASONS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (example_id) *,
                  lower(regexp_replace(label, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g')) AS nl
           FROM feedback),
r AS (SELECT example_id, split,
             CASE WHEN text IS NULL THEN 'null_text'
                  WHEN regexp_full_match(text, '[ \t\n\r]*') THEN 'blank_text'
                  WHEN label_id IS NULL OR label_id NOT BETWEEN 0 AND 2 THEN 'bad_label_id'
                  WHEN label IS NULL THEN 'null_label'
                  WHEN nl <> ['negative', 'neutral', 'positive'][label_id + 1] THEN 'label_mismatch'
             END AS reason
      FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
"""

LABEL_FORMS_PER_SPLIT_SQL = r"""
WITH d AS (SELECT DISTINCT ON (example_id) *,
                  lower(regexp_replace(label, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g')) AS nl
           FROM feedback)
SELECT split, count(*) AS n,
       count(*) FILTER (WHERE label IS NULL) AS null_label,
       count(*) FILTER (WHERE label_id IS NULL OR label_id NOT BETWEEN 0 AND 2) AS bad_label_id,
       count(*) FILTER (WHERE label IS NOT NULL AND nl IN ('negative', 'neutral', 'positive')
                        AND label <> nl) AS variant_form,
       count(*) FILTER (WHERE label IS NOT NULL AND label_id BETWEEN 0 AND 2
                        AND nl <> ['negative', 'neutral', 'positive'][label_id + 1]) AS mismatch
FROM d GROUP BY split
"""

SHARED_TEXTS_SQL = """
WITH d AS (SELECT DISTINCT ON (example_id) * FROM feedback WHERE text IS NOT NULL)
SELECT text, count(*) AS n_examples, count(DISTINCT split) AS n_splits,
       count(DISTINCT label_id) AS n_label_ids
FROM d GROUP BY text HAVING count(*) >= 2
"""

TRAIN_TEXT_LEAKAGE_SQL = """
WITH d AS (SELECT DISTINCT ON (example_id) * FROM feedback),
tr AS (SELECT DISTINCT text FROM d WHERE split = 'train' AND text IS NOT NULL),
s AS (SELECT * FROM (VALUES ('val'), ('test')) AS t(split)),
x AS (SELECT s.split, d.example_id, d.text IN (SELECT text FROM tr) AS leaked
      FROM s LEFT JOIN d ON d.split = s.split)
SELECT split, count(example_id) AS n, count(*) FILTER (WHERE leaked) AS n_in_train,
       CASE WHEN count(example_id) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE leaked) / count(example_id) END AS share
FROM x GROUP BY split
"""

CLASS_MIX_SQL = """
WITH d AS (SELECT DISTINCT ON (example_id) * FROM feedback),
c AS (SELECT split, label_id, count(*) AS n FROM d GROUP BY ALL)
SELECT split, label_id, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""

MAJORITY_CLASS_SQL = """
WITH d AS (SELECT DISTINCT ON (example_id) * FROM feedback WHERE label_id BETWEEN 0 AND 2),
c AS (SELECT split, label_id, count(*) AS c FROM d GROUP BY ALL),
r AS (SELECT *, sum(c) OVER (PARTITION BY split) AS n,
             row_number() OVER (PARTITION BY split ORDER BY c DESC, label_id) AS rk FROM c)
SELECT split, n, label_id AS majority_class, c / n AS majority_share FROM r WHERE rk = 1
"""

DISTINCT_EXAMPLES_SQL = """
SELECT DISTINCT ON (example_id) example_id, split, text, label, label_id FROM feedback
"""

TRAIN_POSITIONS_SQL = """
WITH d AS (SELECT DISTINCT example_id FROM feedback WHERE split = 'train')
SELECT example_id, row_number() OVER (ORDER BY example_id) - 1 AS row_idx FROM d
"""
