"""Several producers of one log partition, and runs that are repeated."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from sentiflow.sources.shared_log import create_file, manifests, publish_once, read_shared_log

BATCH = "batch_id long, sentences array<string>, labels array<string>, label_ids array<int>"


def test_a_file_is_created_once(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        made = list(pool.map(lambda i: create_file(spark, f"{scratch}/m/0.json", str(i)), range(16)))
    assert made.count(True) == 1
    assert [r.value for r in spark.read.text(f"{scratch}/m").collect()] == [str(made.index(True))]


def test_new_publications_follow_and_repeated_ones_do_not(spark, scratch):
    for name, ids in (("a", [0, 1]), ("b", []), ("a", [7]), ("c", [9, 4])):
        publish_once(spark, spark.createDataFrame([(i, ["x"], [None], [1]) for i in ids], BATCH), "t", scratch, name)
    assert [(m["publication"], m["first"], m["records"]) for m in manifests(spark, scratch)] == [("a", 0, 2), ("b", 2, 0), ("c", 2, 2)]
    assert sorted((r.offset, bytes(r.key)) for r in read_shared_log(spark, scratch).collect()) == [(0, b"0"), (1, b"1"), (2, b"4"), (3, b"9")]
