"""Validation and parsing of message payloads.

A payload is UTF-8 JSON ``{"sentences": [...], "labels": [...], "label_ids": [...]}``
holding one batch of examples as three parallel arrays. The value is parsed once
as a part of a larger document, so that text after the object makes it malformed. The
arrays become VARIANTs, which keep the JSON type of every element, so the checks below
are exact and stay inside the JVM:

* ``sentences`` and ``labels`` take strings or numbers (numbers read as text, in the notation they were sent in);
* ``label_ids`` takes integers that fit a 32-bit int;
* a JSON null element passes; extra fields, repeated or not, key order and white space do not matter.

Record status, the first that applies:
``empty`` (null or zero bytes), ``not_utf8``, ``malformed`` (not a JSON object,
an array field of another JSON type, or an element of the wrong type),
``missing_field`` (an array absent or null), ``unequal_lengths``, else ``ok``.

The parsed value is its own column, so the checks that read it many times
stay in generated code and parse the JSON once per row. A filter on the status
would be pushed below that projection by the optimizer and parse again, so
consumers drop rejected records inside a generator or an aggregate instead; see
:func:`sentiflow.operators.messages.unpack_examples`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRAY_FIELDS = ("sentences", "labels", "label_ids")

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_NOT_UTF8 = "not_utf8"
STATUS_MALFORMED = "malformed"
STATUS_MISSING = "missing_field"
STATUS_UNEQUAL = "unequal_lengths"


# Merged element types (as reported for a whole JSON array) that a text field
# and the id field accept; a mixed array is checked element by element.
TEXT_ARRAY_KINDS = ("ARRAY<STRING>", "ARRAY<BIGINT>", "ARRAY<DOUBLE>", "ARRAY<FLOAT>", "ARRAY<VOID>")
ID_ARRAY_KINDS = ("ARRAY<BIGINT>", "ARRAY<VOID>")
MIXED_ARRAY_KIND = "ARRAY<VARIANT>"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _text_array_ok_sql(node: str) -> str:
    kind = f"schema_of_variant({node})"
    kinds = ", ".join(f"'{k}'" for k in TEXT_ARRAY_KINDS)
    element_ok = ("e IS NULL OR is_variant_null(e) OR schema_of_variant(e) IN ('STRING', 'BIGINT', 'DOUBLE', 'FLOAT') "
                  "OR startswith(schema_of_variant(e), 'DECIMAL')")
    mixed = (f"coalesce({kind} = '{MIXED_ARRAY_KIND}' AND "
             f"forall(try_variant_get({node}, '$', 'array<variant>'), e -> {element_ok}), false)")
    return f"({kind} IN ({kinds}) OR startswith({kind}, 'ARRAY<DECIMAL') OR {mixed})"


def _id_array_ok_sql(node: str) -> str:
    kinds = ", ".join(f"'{k}'" for k in ID_ARRAY_KINDS)
    ints = f"try_variant_get({node}, '$', 'array<bigint>')"
    return (f"(schema_of_variant({node}) IN ({kinds}) AND "
            f"coalesce(array_min({ints}) >= {INT_MIN} AND array_max({ints}) <= {INT_MAX}, true))")


# The payload stands before a field that is missing when the payload does not end where it should.
_END = "end of the payload"
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def _parsed_sql(text: str, names: Sequence[str]) -> str:
    fields = ", ".join(f"{f} variant" for f in names)
    return (f"from_json(concat('{{\"payload\":', {text}, ',\"{_END}\":true}}'), "
            f"'payload struct<{fields}>, `{_END}` boolean', {_STRICT})")


# In JSON, a number and all before it since the last one, strings included.
_NUMBER = r"""\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)"""


def with_payload(df: DataFrame, value: str = "value", fields: Sequence[str] = ARRAY_FIELDS) -> DataFrame:
    """Add ``status``, ``n_examples`` and the array ``fields``; other fields are not looked at.

    The arrays are filled when the payload is a JSON object with no element of
    the wrong type (a missing field stays null); they are null for empty,
    non-UTF-8 and malformed payloads. ``n_examples`` is the common array length
    for ``ok`` and 0 otherwise. Each step is its own projection, so every value
    is computed once per row; the steps are SQL expressions, so building the
    plan costs a few calls, which matters when it is rebuilt every micro-batch.
    """
    cols = [f"`{c}`" for c in df.columns if c not in ("status", "n_examples", *ARRAY_FIELDS)]
    text = f"CAST(`{value}` AS STRING)"
    step = df.selectExpr(*cols, f"CASE WHEN is_valid_utf8({text}) THEN {_parsed_sql(text, fields)} END AS _v", f"{text} AS _text")
    step = step.selectExpr(
        # Text after the object could add fields around it, but no second element of an array.
        *cols, "_text", f"coalesce(_v.payload IS NOT NULL AND _v.`{_END}` AND json_array_length(concat('[', _text, ',true]')) = 2, false) AS _obj",
        *[f"_v.payload.{f} AS _n_{f}" for f in fields])
    present = {f: f"NOT (_n_{f} IS NULL OR is_variant_null(_n_{f}))" for f in fields}
    ok = {f: (_id_array_ok_sql(f"_n_{f}") if f == "label_ids" else _text_array_ok_sql(f"_n_{f}"))
          for f in fields}
    wrong = " OR ".join(f"({present[f]} AND NOT {ok[f]})" for f in fields)
    missing = " OR ".join(f"NOT ({present[f]})" for f in fields)
    # A field also counts as missing where its value is no JSON at all; only then is the whole text parsed.
    broken = f"(({missing}) AND try_parse_json(_text) IS NULL)"
    nodes = [f"_n_{f}" for f in fields]
    step = step.selectExpr(*cols, "_text", *nodes, f"(_obj AND NOT ({wrong}) AND NOT {broken}) AS _readable", f"({missing}) AS _missing")
    # Texts sent as numbers keep their notation: the few payloads with such texts are read again with all numbers in quotes.
    texts = [f for f in fields if f != "label_ids"]
    numbers = {f: f"coalesce(schema_of_variant(_n_{f}) NOT IN ('ARRAY<STRING>', 'ARRAY<VOID>'), false)" for f in texts}
    as_sent = "CAST(NULL AS STRING)" if not texts else (
        f"CASE WHEN _readable AND ({' OR '.join(numbers.values())}) THEN from_json(regexp_replace(_text, r'{_NUMBER}', '$1\"$2\"'), "
        f"'struct<{', '.join(f'{f} array<string>' for f in texts)}>') END")
    step = step.selectExpr(*cols, "_readable", "_missing", *nodes, f"{as_sent} AS _as_sent")
    step = step.selectExpr(
        *cols, "_readable", "_missing",
        *[f"CASE WHEN _readable THEN try_variant_get(_n_{f}, '$', 'array<int>') END AS {f}" if f == "label_ids" else
          f"CASE WHEN _readable AND {numbers[f]} THEN _as_sent.{f} WHEN _readable THEN try_variant_get(_n_{f}, '$', 'array<string>') END AS {f}"
          for f in fields])
    equal = " AND ".join(f"size({fields[0]}) = size({f})" for f in fields)
    raw = f"`{value}`"
    status = (f"CASE WHEN {raw} IS NULL OR octet_length({raw}) = 0 THEN '{STATUS_EMPTY}' "
              f"WHEN NOT is_valid_utf8(CAST({raw} AS STRING)) THEN '{STATUS_NOT_UTF8}' "
              f"WHEN NOT _readable THEN '{STATUS_MALFORMED}' "
              f"WHEN _missing THEN '{STATUS_MISSING}' "
              f"WHEN NOT ({equal}) "
              f"THEN '{STATUS_UNEQUAL}' ELSE '{STATUS_OK}' END AS status")
    step = step.selectExpr(*cols, status, *fields)
    return step.selectExpr(*cols, "status",
                           f"CASE WHEN status = '{STATUS_OK}' THEN size({fields[0]}) ELSE 0 END AS n_examples",
                           *fields)


def is_accepted(status: str = "status") -> Column:
    return F.col(status) == F.lit(STATUS_OK)
