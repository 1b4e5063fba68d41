"""Payload checks and unpacking against a plain-Python statement of the same rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from sentiflow.functions.payload import with_payload
from sentiflow.operators import messages as msg
from sentiflow.plans import message_log
from tests.pyref import as_text, status_of

# Payloads made up for the test, one per rule (and their mixes).
CASES = [
    (b'{"sentences":["a","b"],"labels":["n","p"],"label_ids":[0,2]}', "ok", 2),
    (b'{"sentences":["gi\\u1ea3ng"],"labels":["n"],"label_ids":[0]}', "ok", 1),
    (b'{"sentences":["a"],"labels":[1],"label_ids":[1],"z":1}', "ok", 1),
    (b'{"sentences":[],"labels":[],"label_ids":[]}', "ok", 0),
    (b'{"label_ids":[null],"labels":[null],"sentences":[null]}', "ok", 1),
    (b'\n {\n  "sentences": ["a"],\n  "labels": ["n"],\n  "label_ids": [7]\n }\n', "ok", 1),
    (b'{broken', "malformed", 0),
    (b'[1, 2]', "malformed", 0),
    (b'"text"', "malformed", 0),
    (b'   ', "malformed", 0),
    (b'{"sentences":["a"],"labels":["n"],"label_ids":["x"]}', "malformed", 0),
    (b'{"sentences":["a"],"labels":["n"],"label_ids":["1"]}', "malformed", 0),
    (b'{"sentences":["a"],"labels":["n"],"label_ids":[1.5]}', "malformed", 0),
    (b'{"sentences":["a"],"labels":["n"],"label_ids":[3000000000]}', "malformed", 0),
    (b'{"sentences":["a"],"labels":[true],"label_ids":[1]}', "malformed", 0),
    (b'{"sentences":[["a"]],"labels":["n"],"label_ids":[1]}', "malformed", 0),
    (b'{"sentences":"a","labels":["n"],"label_ids":[1]}', "malformed", 0),
    (b'{"sentences":["a"],"labels":[true]}', "malformed", 0),
    (b'{"sentences":["a"]}', "missing_field", 0),
    (b'{"sentences":null,"labels":[],"label_ids":[]}', "missing_field", 0),
    (b'{"sentences":["a","b"],"labels":["n"],"label_ids":[0,2]}', "unequal_lengths", 0),
    (b'', "empty", 0),
    (None, "empty", 0),
    (b'\xff\xfe{"sentences":[]}', "not_utf8", 0),
]


def test_status_rules_on_made_up_payloads(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "i int, value binary")
    got = {r.i: (r.status, r.n_examples) for r in with_payload(df).collect()}
    for i, (value, status, n) in enumerate(CASES):
        assert got[i] == (status, n), (value, got[i])
        assert status_of(value)[:2] == (status, n), value


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_status_and_unpacking_match_python(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    rows = pq.read_table(os.path.join(tables_dir, "messages.parquet")).to_pylist()
    distinct = {}
    for r in rows:
        distinct.setdefault((r["topic"], r["partition"], r["offset"]), r)
    want_status = {k: status_of(r["value"])[:2] for k, r in distinct.items()}
    got = {(r.topic, r.partition, r.offset): (r.status, r.n_examples)
           for r in message_log.parse_message_log(spark, tables_dir).collect()}
    assert got == want_status

    want_examples = set()
    for k, r in distinct.items():
        status, n, obj = status_of(r["value"])
        if status != "ok":
            continue
        for p in range(n):
            want_examples.add((*k, p, as_text(obj["sentences"][p]), as_text(obj["labels"][p]),
                               obj["label_ids"][p]))
    recs = msg.classify_records(msg.distinct_records(spark.read.parquet(
        os.path.join(tables_dir, "messages.parquet"))))
    got_examples = {(r.topic, r.partition, r.offset, r.position, r.text, r.label, r.label_id)
                    for r in msg.unpack_examples(recs).collect()}
    assert got_examples == want_examples


def test_rejects_carry_their_reason(spark, sf0001):
    c = msg.classify_records(msg.distinct_records(spark.read.parquet(
        os.path.join(sf0001, "messages.parquet"))))
    rej = {(r.topic, r.partition, r.offset): r.reason for r in msg.rejects(c).collect()}
    stat = {(r.topic, r.partition, r.offset): r.status for r in c.collect() if r.status != "ok"}
    assert rej == stat
