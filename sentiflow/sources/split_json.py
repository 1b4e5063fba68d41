"""Split files of labelled examples and JSON Lines exports.

A split file is one UTF-8 JSON array of objects with the fields ``Sentence``,
``Sentiment`` and ``Encoded_sentiment``. Files with one element on each line are cut into
blocks that many tasks read at once; the number of lines in the blocks before gives each
element its place. Any other layout needs the whole document, so one task reads such a file.
Every element is then checked and parsed on its own, so one bad element rejects only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.operators.examples import project_examples
from sentiflow.session import broadcast_if_small

# Text, label and class id as split files name them, with their types.
SPLIT_FIELDS = {"Sentence": "string", "Sentiment": "string", "Encoded_sentiment": "int"}

REJECT_NOT_OBJECT = "not_object"
REJECT_BAD_LABEL_ID = "bad_label_id"


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line, n_lines, value``: all lines with their numbers (from 0) in their files.

    Rows of a block have consecutive ids, so a table with one row for each block is enough to number them.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    file = Window.partitionBy("file")
    blocks = blocks.select("file", "block", "first_id", F.sum("n").over(file).alias("n_lines"),
                           (F.sum("n").over(file.orderBy("block")) - F.col("n")).alias("before"))
    return lines.join(broadcast_if_small(blocks), ["file", "block"]).select(
        "file", (F.col("id") - F.col("first_id") + F.col("before")).alias("line"), "n_lines", "value")


def _line_elements(spark: SparkSession, path: str) -> DataFrame:
    """Each line without the brackets of the array (``closed``: they are there) and the commas around its element."""
    first, last = F.col("line") == 0, F.col("line") == F.col("n_lines") - 1
    opened = F.when(first, F.regexp_replace("value", r"^\s*\[", "")).otherwise(F.col("value"))
    inner = F.when(last, F.regexp_replace(opened, r"\]\s*$", "")).otherwise(opened)
    missing = F.char_length("value") - F.char_length(inner) < first.cast("int") + last.cast("int")
    return (_numbered_lines(spark, path).select("file", "line", (first | last).alias("edge"), (~missing).alias("closed"), inner.alias("inner"))
            .select("file", "line", "edge", "closed", F.col("inner").rlike(r"^\s*,").alias("comma_before"),
                    F.col("inner").rlike(r",\s*$").alias("comma_after"),
                    F.trim(F.regexp_replace("inner", r"^\s*,|,\s*$", "")).alias("element"))
            .withColumn("empty", F.col("element") == ""))


def _elements(spark: SparkSession, path: str) -> DataFrame:
    lines = _line_elements(spark, path)
    parsed = F.from_json(F.concat(F.lit("["), "element", F.lit("]")), "array<string>")
    one = (F.size(parsed) == 1) & F.try_parse_json("element").isNotNull()
    n, before, after = F.count_if(~F.col("empty")), F.count_if("comma_before"), F.count_if("comma_after")
    commas = (((before == n - 1) & (after == 0) & ~F.min_by("comma_before", F.when(~F.col("empty"), F.col("line"))))
              | ((after == n - 1) & (before == 0) & ~F.max_by("comma_after", F.when(~F.col("empty"), F.col("line")))))
    # One row for each file.
    files = lines.groupBy("file").agg(
        F.max(((F.col("line") == 0) & F.col("empty")).cast("long")).alias("skipped"),
        (F.bool_and(F.col("closed") & F.when(F.col("empty"), F.col("edge") & ~F.col("comma_before")).otherwise(one)) & commas).alias("by_line")).collect()
    by_line = {f.file: f.skipped for f in files if f.by_line}
    whole = spark.read.text(path, wholetext=True)
    if by_line:
        whole = whole.where(~F.col("_metadata.file_path").isin(list(by_line)))
    found = whole.select(F.posexplode(F.from_json("value", "array<string>")).alias("position", "raw"))
    if not by_line:
        return found
    skipped = spark.createDataFrame(list(by_line.items()), "file string, skipped long")
    single = lines.where(~F.col("empty")).join(F.broadcast(skipped), "file")
    return single.select((F.col("line") - F.col("skipped")).alias("position"), F.get(parsed, F.lit(0)).alias("raw")).unionByName(found)


def _checked(spark: SparkSession, path: str) -> DataFrame:
    el = _elements(spark, path).withColumn("_v", F.try_parse_json("raw"))
    v = F.col("_v")
    is_object = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    lid = F.variant_get(v, "$.Encoded_sentiment", "variant")
    lid_ok = (lid.isNull() | F.is_variant_null(lid)
              | ((F.schema_of_variant(lid) == "BIGINT") & F.try_variant_get(lid, "$", "int").isNotNull()))
    reason = (F.when(~is_object, F.lit(REJECT_NOT_OBJECT))
              .when(~lid_ok, F.lit(REJECT_BAD_LABEL_ID)))
    return el.withColumn("reason", reason)


def read_split_json(spark: SparkSession, path: str) -> DataFrame:
    """Examples of a split file: position (from 0, file order), text, label, label_id.

    Fields are read with a declared schema; a missing field is null. Escaped and
    raw non-ASCII text read the same. Elements that fail the schema are left out;
    :func:`split_json_rejects` lists them.
    """
    c = _checked(spark, path).filter(F.col("reason").isNull())
    fields = [F.try_variant_get("_v", f"$.{name}", kind).alias(name) for name, kind in SPLIT_FIELDS.items()]
    return project_examples(c.select(F.col("position").cast("long"), *fields), *SPLIT_FIELDS, keep=["position"])


def split_json_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Elements of a split file that fail the schema: position, raw element, reason."""
    c = _checked(spark, path).filter(F.col("reason").isNotNull())
    return c.select(F.col("position").cast("long"), "raw", "reason")


def write_examples_jsonl(df: DataFrame, path: str) -> None:
    """Write examples as UTF-8 JSON Lines, non-ASCII characters unescaped, nulls as null."""
    cols = [c for c in ("example_id", "text", "label", "label_id") if c in df.columns]
    line = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_examples_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines examples back with a declared schema."""
    schema = "example_id bigint, text string, label string, label_id int"
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
