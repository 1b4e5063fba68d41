"""Token alignment, conversation repair and host rules against plain-Python versions, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import heapq
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sentiflow.llm import turn_repair
from sentiflow.llm.host_rules import host_rates, judge_by_host, rules
from sentiflow.llm.saved import saved
from sentiflow.llm.token_alignment import Aligner, align_documents, align_tokens, link_counts, read_tokenizer_pair, with_link_sums
from sentiflow.llm.turn_repair import NEXT, Repair, Turn, repair_conversations, repair_report

# Columns whose names the jobs use themselves.
EXTRA = ["row", "host", "id", "links", "groups", "copy", "edit", "fault"]
DOCUMENT = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA)
TEXTS = [
    "Plain words, and again plain words.", "Plain words, and again plain words.", None, "", " ", "a  b   c ", " lead", "</s> <|endoftext|> <0x41>",
    "tabs\tand\nlines \n x", "x▁y is not given back", "é ñ 漢字🙂 naïve", "=" * 700 + " " + "-" * 333, "don't we'll 12345 6,7", "word " * 3000,
    " odd　space \u0085x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a", *["x"] * len(EXTRA)) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None, *[None] * len(EXTRA))]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def tokenizer_paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected_alignment(texts):
    """Groups and links of each text by the tokenizers' own libraries, and in how many texts each link is."""
    pair = read_tokenizer_pair(*tokenizer_paths())
    first, second = Tokenizer.from_file(tokenizer_paths()[0]), SentencePieceProcessor(model_file=tokenizer_paths()[1])
    first.encode_special_tokens = True
    found, documents = [], collections.Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        data = (" " + text).encode() if text else b""
        if b"".join(pair.first[i] for i in a) != data or b"".join(pair.second[i] for i in b) != data:
            a, b = [], []
        ends = []
        for tokens, ids in ((pair.first, a), (pair.second, b)):
            at, own = 0, {}
            for i in ids:
                at += len(tokens[i])
                own[at] = i
            ends.append(own)
        groups, held = [], ([], [])
        for at in sorted({*ends[0], *ends[1]}):
            for side in (0, 1):
                if at in ends[side]:
                    held[side].append(ends[side][at])
            if at in ends[0] and at in ends[1]:
                groups.append(held)
                held = ([], [])
        links = collections.Counter((i, j) for g in groups for i in g[0] for j in g[1])
        documents.update(links.keys())
        found.append((len(a), len(b), groups, links))
    return found, documents


def test_alignment_equals_the_tokenizers_libraries(spark, docs):
    pair = spark.sparkContext.broadcast(read_tokenizer_pair(*tokenizer_paths()))
    aligned = saved(align_tokens(docs, pair).withColumn("row", F.monotonically_increasing_id()), "aligned")
    got = with_link_sums(aligned, link_counts(aligned, pair), pair).collect()
    texts = [*TEXTS, TEXTS[0]]
    found, documents = expected_alignment(texts)
    top = collections.defaultdict(int)
    for (a, _), n in documents.items():
        top[a] = max(top[a], n)
    expected = collections.Counter()
    for i, (n_a, n_b, groups, links) in enumerate(found):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected[(i if i < len(TEXTS) else None, n_a, n_b, len(groups), links.total(), shown,
                  sum(n for k, n in links.items() if documents[k] == top[k[0]]), sum(n * documents[k] for k, n in links.items()))] += 1
    assert collections.Counter((r.id, r.n_first, r.n_second, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in got) == expected
    assert found[9][0] == 0 and found[11][0] > 0


def test_texts_aligned_together_stay_apart():
    # Made-up texts: white space at the end of one and the start of the next, and words that are equal up to a NUL character.
    texts = ["ends in spaces  ", " starts with one", " ", "  x", "line\n", "\n line", "a", "a\0t", "a\0", "\0", "a\0t a"]
    n_first, n_second, n_groups, n_links, groups, *_ = (c.to_pylist() for c in Aligner(read_tokenizer_pair(*tokenizer_paths())).align(texts))
    expected = [(a, b, len(g), links.total(), ";".join(",".join(map(str, i)) + "|" + ",".join(map(str, j)) for i, j in g))
                for a, b, g, links in expected_alignment(texts)[0]]
    assert list(zip(n_first, n_second, n_groups, n_links, groups, strict=True)) == expected


def test_alignment_of_tables(spark, sf0001, nothing):
    rows = align_documents(spark, sf0001).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    pair = spark.sparkContext.broadcast(read_tokenizer_pair(*tokenizer_paths()))
    aligned = align_tokens(nothing, pair).withColumn("row", F.lit(1))
    assert with_link_sums(aligned, link_counts(aligned, pair), pair).count() == 0


def cheapest_repair(codes):
    """The cheapest edits, ASCII-least on ties: first the cost by Dijkstra's search, then every way within it."""
    def steps(i, last):
        if i < len(codes):
            turn = codes[i]
            yield 3, "D", i + 1, last
            if turn != "-":
                for role in NEXT[last]:
                    if turn.lower() == role:
                        yield int(turn.isupper()), "K", i + 1, role
                    elif role != "s":
                        yield 2 + turn.isupper(), "R", i + 1, role
        for role in NEXT[last]:
            if role != "s":
                yield 2, "I", i, role

    queue, seen = [(0, 0, "")], set()
    while True:
        limit, i, last = heapq.heappop(queue)
        if i == len(codes) and last in ("", "a"):
            break
        if (i, last) not in seen:
            seen.add((i, last))
            for cost, _, j, role in steps(i, last):
                heapq.heappush(queue, (limit + cost, j, role))
    found = []

    def walk(i, last, cost, edits):
        if cost <= limit:
            if i == len(codes) and last in ("", "a"):
                found.append((cost, edits))
            for more, edit, j, role in steps(i, last):
                walk(j, role, cost + more, edits + edit)

    walk(0, "", 0, "")
    return min(found)


@pytest.mark.parametrize("block", [1, 2, 8])
def test_repairs_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block)
    names, rng = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}, random.Random(block)
    for _ in range(300):
        codes = "".join(rng.choice("suaxSUA-uaua") for _ in range(rng.randint(0, 7)))
        repair, edited = Repair(), []
        for c in codes:
            edited += repair.add(Turn(0, names.get(c.lower()), "x", "blank" if c == "-" else "truncated" if c.isupper() else None))
        edited += repair.finish()
        edits = "".join(edit for _, edit, _ in edited)
        cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e in edits) + sum(t is not None and e != "D" and t.fault == "truncated" for t, e, _ in edited)
        assert (cost, edits) == cheapest_repair(codes), codes
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, _, role in edited if role))


def test_long_conversations_are_settled_on_the_way():
    repair = Repair()
    for i in range(20_000):
        list(repair.add(Turn(i, ("user", "assistant")[i % 2] if i % 11 else "user", "x.", None)))
        assert len(repair.waiting) < 50


def test_repaired_rows_and_report(spark):
    # Made-up turns with nulls, repeated rows, equal turn numbers and gaps.
    turns = [(1, None, "system", "Be kind."), (1, 2, "user", "Hi there."), (1, 2, "user", "Hi there."), (1, 5, "assistant", "Hello"),
             (2, 0, None, "Who says this?"), (2, 1, "assistant", None), (3, 0, "user", " \n"), (None, 0, "user", "Lost.")]
    df = spark.createDataFrame([(*t, "x", "y") for t in turns], "conv_id long, turn long, role string, text string, edit string, copy string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id long")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in repair_report(df, ids).collect()}
    assert got == {1: (2, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 1, 6, "DD"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 0, ""),
                   None: (0, 0, 0, 0, 0, 2, "KI")}
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(df, ids).collect()}
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hi there.\nassistant:Hello").hexdigest()
    assert digests[None] == hashlib.sha256(b"user:Lost.\nassistant:").hexdigest()
    assert digests[3] == digests[4] == hashlib.sha256().hexdigest()
    assert repair_conversations(df.limit(0)).count() == repair_report(df.limit(0), ids.limit(0)).count() == 0


def expected_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    covered = {i for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for i in range(k, k + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_text_measures(docs, nothing):
    rng = random.Random(5)
    few = [" ".join(rng.choice("ab") for _ in range(60)) + "\n" + " ".join(rng.choice("abcdefgh") for _ in range(40)) for _ in range(30)]
    df = docs.unionByName(docs.sparkSession.createDataFrame([(100 + i, t, "b", *["#"] * len(EXTRA)) for i, t in enumerate(few)], DOCUMENT))
    got = collections.Counter((r.id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judge_by_host(df).collect())
    rows = [*enumerate(TEXTS), (None, TEXTS[0]), *enumerate(few, 100)]
    assert got == collections.Counter((i, *expected_measures(t)) for i, t in rows)
    assert judge_by_host(nothing).count() == 0


def test_bad_hosts_take_their_documents_with_them(spark):
    good = " ".join(f"word{i}" for i in range(30))
    bad = good + " " + "#" * 40
    rows = [(i, bad if i % 10 else good, "spam") for i in range(200)]
    rows += [(1000 * h + i, bad if i == 0 else good, f"host{h}") for h in range(1, 40) for i in range(20)]
    # One failing document does not make a host bad; one without a host is judged alone.
    rows += [(99_000, bad, "single"), (99_001, bad, None), (99_002, "too short", "host1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.id: r for r in judge_by_host(df).collect()}
    assert {r.host for r in got.values() if r.host_rejected} == {"spam"}
    assert {i for i, r in got.items() if not r.kept} == {*range(200), 99_002}


def test_rates_are_drawn_to_the_mean_as_far_as_hosts_are_alike(spark):
    names = list(rules())

    def rates(hosts):
        rows = [(h, *[i < failed] * len(names)) for h, (n, failed) in hosts.items() for i in range(n)]
        found = host_rates(spark.createDataFrame(rows, "host string, " + ", ".join(f"{r} boolean" for r in names)))
        return {r.host: r.symbols for r in found.collect()}

    alike = rates({"a": (10, 5), "b": (1000, 500), "c": (100, 50)})
    assert all(abs(r - 0.5) < 1e-9 for r in alike.values())
    apart = rates({"a": (1000, 990), "b": (1000, 10), "c": (2, 2), "d": (1000, 500)})
    assert apart["a"] > 0.98 and apart["b"] < 0.02 and 0.5 < apart["c"] < 1
