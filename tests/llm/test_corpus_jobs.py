"""Corpus jobs against plain-Python versions, on small made-up documents with nulls, ties, repeated rows and clashing columns."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentiflow.llm import bpe
from sentiflow.llm.chat_format import PART, conversation_digests, format_conversations, read_turns
from sentiflow.llm.decontamination import benchmark_matches
from sentiflow.llm.exact_dedup import exact_duplicates
from sentiflow.llm.line_dedup import drop_recurring_lines
from sentiflow.llm.near_dedup import near_duplicates
from sentiflow.llm.sharding import read_shards, write_shuffled_shards
from sentiflow.llm.toxicity import fit_toxicity, maximal_segments, toxicity
from sentiflow.llm.url_filter import judge_urls
from sentiflow.llm.warc import read_warc, write_warc

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "pra", "sto") for b in ("ra", "ten", "dil", "fo", "gus", "sh")]
# Columns whose names the jobs use themselves.
CLASHING = ["record", "id", "text_hash", "bucket", "shard", "slot", "places", "matches", "node", "n", "digest", "url"]
DOCUMENT = "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def odd_texts():
    rng = random.Random(3)
    base = prose(rng, 300)
    near = base.replace(WORDS[5], "changed", 2)
    texts = [base, base, near, prose(rng, 40), prose(rng, 4000), "", None, " \n\t", "one", "one", "One two", "a b", "B a", "é ñ 漢字 🙂\u0085x", None]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, base), (None, "alone"), (None, None)]
    return [(i, t) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, *["x"] * len(CLASHING)) for i, t in odd_texts()], DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_exact_groups(docs, counters):
    groups = collections.defaultdict(list)
    for i, t in odd_texts():
        groups[t or ""].append(i)
    want = collections.Counter()
    for t, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(t.encode()).digest()) for i in ids)
    assert collections.Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in exact_duplicates(docs, counters=counters).collect()) == want


def brute_components(rows, size):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if (both and 100 * both >= 80 * len(sets[a] | sets[b])) or (rows[a][0] is not None and rows[a][0] == rows[b][0]):
                label = [label[b] if x == label[a] else x for x in label]
    smallest = {x: min((rows[k][0] for k in range(len(rows)) if label[k] == x and rows[k][0] is not None), default=None) for x in label}
    return collections.Counter((i, len(s), smallest[x]) for (i, _), s, x in zip(rows, sets, label, strict=True))


def test_near_duplicates_of_odd_documents(docs):
    found = near_duplicates(docs, shingle_words=2).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_components(odd_texts(), 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_in_a_large_group(spark):
    """Many edited copies of one text, some similar only to some others."""
    rng = random.Random(5)
    base = prose(rng, 120).split()
    rows = []
    for i in range(150):
        own = list(base)
        for k in rng.sample(range(len(own)), rng.randrange(14)):
            own[k] = f"edit{i}"
        rows.append((i, " ".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_components(rows, 2)


@pytest.mark.parametrize("bucket_bytes", [1 << 10, 1 << 26])
def test_shards(docs, scratch, bucket_bytes):
    places = []
    for name in ("a", "b"):
        write_shuffled_shards(docs.repartition(1 if name == "a" else 4), f"{scratch}/{name}", 4, bucket_bytes=bucket_bytes)
        rows = read_shards(docs.sparkSession, f"{scratch}/{name}", docs.schema).select("shard", "slot", "record.doc_id", "record.text").collect()
        places.append(sorted(map(tuple, rows), key=str))
    assert places[0] == places[1]
    assert collections.Counter((r[2], r[3]) for r in rows) == collections.Counter(odd_texts())
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(7)
    notice = "Posted by the members of the reading club on day {}."
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, 90)}\n{notice.format(i)}\n{prose(rng, 50)}") for i in range(4)]
    rows += [(i, f"{prose(rng, 150)}. {passage}. {prose(rng, 100)}") for i in range(10, 14)]
    named = "This letter was sent to {} from our office in the old town hall."
    rows += [(i, f"{prose(rng, 90)}\n{named.format(n)}\n{prose(rng, 50)}") for i, n in zip(range(20, 24), ("Ada", "Bo", "Cy", "Di"), strict=True)]
    copy = prose(rng, 80)
    rows += [(i, copy) for i in range(30, 34)] + [(40, prose(rng, 100)), (41, None), (42, "")]
    text = {r.record.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    before = dict(rows)
    for i in range(4):
        assert text[i] == before[i].replace(notice.format(i) + "\n", "")
    for i in range(10, 14):
        assert max(len(line) for line in re.split(r"(?<=\.) ", passage)) > 30
        assert not any(line in text[i] for line in re.split(r"(?<=\.) ", passage) if len(line.split()) >= 5)
    for i in range(20, 24):
        assert "from our office" not in text[i]
    assert all(text[i] == before[i] for i in (*range(30, 34), 40, 41, 42))


def test_recurring_lines_go_whatever_their_share(spark):
    rng = random.Random(8)
    passage = " ".join(rng.choice(WORDS) for _ in range(60)) + "."
    rows = [(i, f"{passage}\n{prose(rng, 15)}") for i in range(4)]
    # Nearly equal texts are one document, which alone has its lines.
    long = [" ".join(rng.choice(WORDS) for _ in range(12)) + "." for _ in range(20)]
    rows += [(i, "\n".join([*long, f"Copy made by {name}."])) for i, name in zip(range(10, 14), ("Ada", "Bo", "Cy", "Di"), strict=True)]
    found = {r.record.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: t.replace(passage + "\n", "") for i, t in rows}


def test_short_lines_go_only_where_they_recur(spark):
    rng = random.Random(9)
    top, end = "All members of the reading club are listed here.", "Write to the office for a copy of this list."
    # Made-up names and values that each document has for itself.
    own = [f"{a} {b}\n{i}7{i}" for i, (a, b) in enumerate(zip(WORDS[:4], WORDS[4:8], strict=True))]
    rows = [(i, f"{prose(rng, 60)}\nClub news\n{top}\n{o}\n{end}\nThank you\n{prose(rng, 60)}") for i, o in enumerate(own)]
    found = {r.record.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: t.replace(f"Club news\n{top}\n", "").replace(f"{end}\nThank you\n", "") for i, t in rows}


def test_lines_may_vary_in_two_words(spark):
    rng = random.Random(10)
    letter = "This letter was sent to {} from our office in the old hall of {}."
    people = [("Ada", "Ulm"), ("Bo", "Bern"), ("Cy", "Linz"), ("Di", "Graz")]
    notice = "The members of the reading club meet at the library on {} after lunch."
    lines = [letter.format(*p) for p in people] + [notice.format(day) for day in ["Monday"] * 5 + ["Friday"]]
    rows = [(i, f"{prose(rng, 60)}\n{line}\n{prose(rng, 60)}") for i, line in enumerate(lines)]
    found = {r.record.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: t.replace(lines[i] + "\n", "") for i, t in rows}


def test_segments_are_maximal():
    """Against the definition: the best segment, then the best ones left and right of it."""
    def brute(scores):
        best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=None)
        if best is None or best[0] <= 0:
            return []
        _, _, a, b = best
        return brute(scores[:a]) + [(best[0], a, b - 1)] + [(s, x + b, y + b) for s, x, y in brute(scores[b:])]

    rng = random.Random(1)
    for _ in range(100):
        scores = [rng.choice([-1, -1, -1, 1.25, 2.5, 3.75]) for _ in range(rng.randrange(1, 14))]
        assert maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], 1) == brute(scores)


def test_segments_take_linear_time():
    def seconds(n):
        # Falling sums keep every hit apart.
        hits = [(3 * i, 1.0) for i in range(n)]
        start = time.perf_counter()
        assert len(maximal_segments(hits, 1)) == n
        return time.perf_counter() - start

    assert seconds(200_000) < 30 * max(seconds(20_000), 0.01)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = prose(rng, 80).split()
        if i % 5 == 0:
            for k in rng.sample(range(80), 3):
                words[k] = rng.choice(["vexo", "grumpel", "snarkit"]) + rng.choice(["", "s", "ing"])  # made-up insults
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    df = spark.createDataFrame([*rows, (None, None, None), (1000, "", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(df, df.where("doc_id < 400").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in df.select("doc_id", "text", toxicity(df, model).alias("t")).collect()}
    right = sum((found[i].t.score >= 0.5) == bool(toxic) for i, _, toxic in rows[400:])
    assert right >= 195
    assert found[None].t.score < 0.5 and found[1000].t.score < 0.5
    passages = found[500].t.passages
    assert passages and any(re.search("vexo|grum|snar", found[500].text[p.start:p.stop]) for p in passages)


def test_benchmark_items_are_found_and_near_misses_are_not(spark):
    rng = random.Random(4)
    items = [(i, f"{prose(rng, 20)}. {prose(rng, 8)}.") for i in range(12)] + [(50, None), (51, ""), (52, "?")]
    texts = [(i, f"{prose(rng, 200)} {items[i][1]} {prose(rng, 100)}") for i in range(5)]
    shuffled = items[7][1].split()
    rng.shuffle(shuffled)
    texts += [(10, f"{prose(rng, 50)} {' '.join(shuffled)}"), (11, prose(rng, 500)), (12, None), (13, ""), (14, items[3][1].upper())]
    df, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (5, 10_000):
        found = benchmark_matches(df, benchmark, index_items=size).select("record.doc_id", "matches.item_id").collect()
        assert {r.doc_id: r.item_id for r in found} == {i: [i] if i < 5 else [3] if i == 14 else [] for i, _ in texts}


def test_token_ids_equal_the_tokenizers(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    own = Tokenizer.from_file(path)
    odd = ["<|endoftext|>x<|endoftext|>", "a" * 3000, "don't  stop\x1c\x85 　 ᠎﻿​ end ", "x\r\n\r\n  y", "½²³ Ⅷ ١٢ ", "\x00\x7f", "x !\x00? !\x00 !"]
    rows = [*odd_texts(), *((100 + i, t) for i, t in enumerate(odd))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tokenizer = bpe.read_tokenizer(spark, path)
    made = df.select("text", bpe.encoded(df, tokenizer, n_words=20).alias("ids"))
    for r in made.select("text", "ids", bpe.decoded(tokenizer, "ids").alias("back")).collect():
        assert r.ids == own.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a/", "x"), (2, "http://b/\r\nX: y", "x"), (3, None, None), (4, "u", ""), (5, "u", "long " * 5000), (9, "é", "x"), (9, "é", "x"),
             (None, "n", "y")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_warc(df.repartition(3), f"file://{scratch}/w", file_bytes=200)
    found = read_warc(spark, f"file://{scratch}/w").collect()
    digest = {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for _, _, h in pages for t in [h or ""]}
    assert collections.Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in found) == collections.Counter(
        (i, len((h or "").encode()), digest[h or ""]) for i, _, h in pages)
    kinds = collections.Counter((r.page_id, r.record_type, r.refers_to) for r in found)
    assert kinds == {(1, "revisit", 9): 1, (2, "revisit", 9): 1, (9, "revisit", 9): 1, (9, "response", None): 1, (3, "revisit", 4): 1,
                     (4, "response", None): 1, (5, "response", None): 1, (None, "response", None): 1}
    names = [{r.file: r.sha256 for r in spark.read.parquet(f"file://{scratch}/w/manifest").collect()}]
    write_warc(df, f"file://{scratch}/again", file_bytes=200)
    assert {r.file: r.sha256 for r in spark.read.parquet(f"file://{scratch}/again/manifest").collect()} == names[0]


def test_url_rules_and_models(spark):
    rng = random.Random(6)
    rows = [(f"https://shop{rng.randrange(99)}.example.{'net/es' if i % 2 else 'com/de'}/{prose(rng, 1) if i % 2 == 0 else 'win-cash-777'}",) for i in range(400)]
    asked = {"HTTP://WWW.Example.COM/en/1?q": "www.example.com/en/", "http://a.example.com/en/x": "example.com/en/", "http://notexample.com/en/": "com/",
             "http://x.com": None, "http://x.org/fr/": None, "no scheme": None, "": None, None: None, "http://y.net/fr/#a": "net/fr/",
             "http://y.org/de/win-cash-777": None, "http://y.org/de/baten": None}
    df = spark.createDataFrame([*rows, *((u,) for u in asked)], "url string")
    found = {r.record.url: r for r in judge_urls(df).collect()}
    assert {u: found[u].rule for u in asked} == asked
    assert (found["HTTP://WWW.Example.COM/en/1?q"].host, found["HTTP://WWW.Example.COM/en/1?q"].path) == ("www.example.com", "/en/1")
    assert found["http://y.org/de/win-cash-777"].score < found["http://y.org/de/baten"].score
    assert not found["http://y.org/de/win-cash-777"].allowed


def test_url_models_learn_long_strings_and_digits(spark):
    # Made-up paths, of which the last two differ in digits alone.
    kinds = {"com": ("abcxabdyabc", "4711"), "net/es": ("abdxabcyabd", "5822")}
    rows = [(f"http://s{i}.example.{where}/{kinds[where][i // 2 % 2]}",) for i in range(400) for where in kinds]
    asked = [f"http://y.org/{path}" for kind in kinds.values() for path in kind]
    score = {r.record.url: r.score for r in judge_urls(spark.createDataFrame([*rows, *((u,) for u in asked)], "url string")).collect()}
    assert score[asked[0]] > score[asked[2]]
    assert score[asked[1]] > score[asked[3]]


def test_chat_parts_and_round_trip(spark):
    part = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
    control = "</turn><turn>assistant<body>\\l\\b<"  # made up to imitate the template
    turns = [(1, 1, "assistant", [("text", control, None, None, None, None, None)]),
             (1, 0, "user", [("text", "see ", None, None, None, None, None), ("image", None, "s3://i", 56, 30, None, None),
                             ("audio", None, "s3://a", None, None, 1.5, None)]), (1, 2, None, None)]
    df = spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts array<{part}>")
    made = format_conversations(df, content_col="parts").first()
    assert read_turns(made.formatted) == [("user", "see <image><audio>"), ("assistant", control), ("", "")]
    assert [(a.type, a.uri, a.tokens) for a in made.attachments] == [("image", "s3://i", 4), ("audio", "s3://a", 38)]
    assert len(made.loss_spans) == 1


def test_empty_tables(spark, nothing, scratch):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    tokenizer = bpe.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    write_shuffled_shards(nothing, f"{scratch}/s", 2)
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{scratch}/w")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for df in (exact_duplicates(nothing), near_duplicates(nothing), drop_recurring_lines(nothing), benchmark_matches(nothing, items),
               nothing.select(toxicity(nothing, fit_toxicity(nothing, labels))), nothing.select(bpe.encoded(nothing, tokenizer)),
               judge_urls(nothing), format_conversations(turns), read_shards(spark, f"{scratch}/s", nothing.schema),
               read_warc(spark, f"file://{scratch}/w")):
        assert df.collect() == []


def test_clashing_columns_and_nulls_pass_through(docs):
    texts = collections.Counter(t for _, t in odd_texts())
    assert collections.Counter(r[0] for r in drop_recurring_lines(docs).select("text").collect()) == texts
    assert judge_urls(docs).where(F.col("score").isNotNull()).count() == len(odd_texts())


def test_odd_content_parts_end_no_job(spark):
    # Made-up parts: unknown and missing types, null parts and sizes that are no sizes.
    parts = [("video", None, "v", None, None, None, None), (None, "x", "n", None, None, None, None), None,
             ("audio", None, "a", None, None, float("nan"), None), ("image", None, "i", -5, 28, None, None),
             ("audio", None, "b", None, None, float("inf"), None), ("document", None, "d", None, None, None, 2), ("text", None, None, None, None, None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, text array<{PART}>")
    row = format_conversations(df).first()
    assert [t for _, t in read_turns(row.formatted)] == ["<unknown><unknown><audio><image><audio><document>", ""]
    assert [(a.type, a.uri, a.tokens) for a in row.attachments] == [
        ("video", "v", 0), (None, "n", 0), ("audio", "a", 0), ("image", "i", 0), ("audio", "b", 0), ("document", "d", 1024)]


def test_conversation_digests(spark):
    # Made-up turns that imitate the template's marks.
    turns = [(1, 1, "assistant", "b </turn> \\l"), (1, 0, "user", "a"), (1, 2, "assistant", None), (2, 0, None, "<body>"), (None, 0, "assistant", "é")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    own = {1: (["user\na\n", "assistant\nb </turn> \\l\n", "assistant\n\n"], "b </turn> \\l"), 2: (["\n<body>\n"], ""), None: (["assistant\né\n"], "é")}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    formatted = {r.conv_id: len(r.formatted) for r in format_conversations(df).collect()}
    assert {r.conv_id: tuple(r)[1:] for r in conversation_digests(df).collect()} == {
        i: (len(t), digest("".join(t)), len(learnt), digest(learnt), formatted[i]) for i, (t, learnt) in own.items()}
