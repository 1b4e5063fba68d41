"""Message-log jobs against plain-Python statements of their results."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sentiflow.plans import message_log
from tests.pyref import as_text, status_of
from tests.pyref import tokens as split_tokens


def _records(tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "messages.parquet")).to_pylist()
    out = {}
    for r in rows:
        out.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return out


def _examples(records):
    """(key, position, text, label, label_id) of every array position of accepted records."""
    for k, r in records.items():
        status, n, obj = status_of(r["value"])
        if status == "ok":
            for p in range(n):
                yield k, p, as_text(obj["sentences"][p]), as_text(obj["labels"][p]), obj["label_ids"][p]


def _model(tables_dir, model_id):
    vocab = {r["token"]: r["token_id"]
             for r in pq.read_table(os.path.join(tables_dir, "vocab.parquet")).to_pylist()}
    w = defaultdict(lambda: [0.0, 0.0, 0.0])
    for r in pq.read_table(os.path.join(tables_dir, "weights.parquet")).to_pylist():
        if r["model_id"] == model_id:
            w[r["token_id"]][r["class_id"]] = r["weight"]
    def logits(text):
        ids = [0] + [vocab.get(t, 3) for t in split_tokens(text)[:30]] + [2]
        return [sum(w[i][k] for i in ids) for k in range(3)], ids
    return logits


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_reject_summary_and_batch_sizes(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    recs = _records(d)
    per_topic = Counter(k[0] for k in recs)
    status = {k: status_of(r["value"]) for k, r in recs.items()}
    rej = Counter((k[0], s[0]) for k, s in status.items() if s[0] != "ok")
    got = {(r.topic, r.status): (r.n_rejected, r.share) for r in message_log.reject_summary(spark, d).collect()}
    assert set(got) == set(rej)
    for key, n in rej.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(n / per_topic[key[0]])
    sizes = Counter((k[0], s[1]) for k, s in status.items() if s[0] == "ok")
    got_sizes = {(r.topic, r.n_examples): r.n_records for r in message_log.batch_size_distribution(spark, d).collect()}
    assert got_sizes == dict(sizes)
    mix = Counter((k[0], y) for k, _, _, _, y in _examples(recs))
    got_mix = {(r.topic, r.label_id): r.n for r in message_log.stream_class_distribution(spark, d).collect()}
    assert got_mix == dict(mix)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_peek_and_fetch(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    recs = _records(d)
    part = sorted(k for k in recs if k[0] == "coursefb.main.train" and k[1] == 0)[:10]
    got = message_log.peek_messages(spark, d).orderBy("offset").collect()
    assert [r.offset for r in got] == [k[2] for k in part]
    for r, k in zip(got, part):
        rec = recs[k]
        assert r.key == (None if rec["key"] is None else rec["key"].decode())
        s, _, obj = status_of(rec["value"])
        if s in ("empty", "not_utf8", "malformed"):
            assert (r.sentences, r.labels, r.label_ids) == (None, None, None)
        else:
            assert r.sentences == (None if obj.get("sentences") is None else [as_text(x) for x in obj["sentences"]])
            assert r.label_ids == obj.get("label_ids")
    for idx in (0, 3, 100):
        want = {}
        for k in recs:
            if k[0] == "coursefb.main.test" and k[2] >= idx:
                want[k[1]] = min(want.get(k[1], k[2]), k[2])
        got = {r.partition: r.offset for r in message_log.fetch_batch(spark, d, idx=idx).collect()}
        assert got == want


def test_normalized_text_collisions_match_python(spark, odd):
    import re
    import unicodedata

    from sentiflow.plans import examples

    def norm(t):
        t = re.sub(r"[ \t\n\r]+", " ", unicodedata.normalize("NFC", t).lower())
        return t.strip(" ")

    fb = {r["example_id"]: r for r in pq.read_table(os.path.join(odd, "feedback.parquet")).to_pylist()}
    groups = defaultdict(lambda: [set(), 0])
    for r in fb.values():
        if r["text"] is not None:
            g = groups[norm(r["text"])]
            g[0].add(r["text"])
            g[1] += 1
    want = {k: (len(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2}
    got = {r.norm_text: (r.n_variants, r.n_examples)
           for r in examples.normalized_text_collisions(spark, odd).collect()}
    assert got == want
