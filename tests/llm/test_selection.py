"""Filter audit, resampling and chat formatting against brute force."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vialflow.llm import filter_audit, reply_trees, resampling
from vialflow.llm.queries import conversation_digests

# Invented texts with odd contents.
ODD_TEXTS = [None, "", " ", "a", "A#B", "\x00 \x00", "word " * 130, "w" * 300 + " " + "w" * 300 + " " + "w" * 299 + "v",
             "ÄÖ 漢字 漢字 😀", "ONE TWO three", "a", " ".join(f"t{k}" for k in range(150)), "x" * 70_000,
             "abcdefgh1 abcdefgh2 abcdefgh1"]


def documents(spark, folder):
    """The given documents (repeating some ids) and the odd ones, with a clashing column."""
    given = [(r["doc_id"], r["text"], r["lang"], "x") for r in
             spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    odd = [(10_000 + k, text, None if k % 2 else "", "y") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(given + odd, "doc_id long, text string, lang string, part string")


def test_measures_of_single_texts():
    values = filter_audit.measure(pa.array(ODD_TEXTS, pa.string()))
    for text, *found in zip(ODD_TEXTS, *values):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert found == [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text),
                         len(re.findall(r"[#$%&*|]", text))]


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(filter_audit.Words, "hashed", lambda self: self.length.astype("u8") * 0)
    words = [f"{k % 40:0{3 + k % 2 * 80}d}" for k in range(200)]
    assert filter_audit.measure(pa.array([" ".join(words), words[0]]))[1].tolist() == [len(set(words)), 1]


def test_filter_audit_equals_applying_the_filters(spark, sf_small):
    docs = documents(spark, sf_small)
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    known = {r["doc_id"]: r for r in labels.collect()}
    groups = defaultdict(list)
    seen = set()
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        label = known.get(r["doc_id"])
        groups[r["lang"] or ""].append((fails, bool(label and label["quality"] == 1), bool(label and label["toxic"] == 1)))
    expected, by_filter = {}, Counter()
    for part, rows in groups.items():
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [row for row in left if row[0][name]]
                left = [row for row in left if not row[0][name]]
                failing = [row for row in rows if row[0][name]]
                expected[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(sum(f[0].values()) == 1 for f in failing),
                    sum(r[1] for r in removed), sum(r[2] for r in removed)]
                by_filter[part, name] += len(removed)
    found = filter_audit.audit_filters(spark, docs, labels).collect()
    assert len(found) == len(expected)
    for r in found:
        key = r["part"], r["filter_order"], r["step"]
        assert list(r)[3:] == [*expected[key], by_filter[r["part"], r["filter_order"][r["step"] - 1]]]
    assert filter_audit.audit_filters(spark, docs.limit(0), labels).count() == 0


def test_filter_audit_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "b"), (2, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(spark, docs.withColumn("lang", F.lit("en")), labels, filters={"R": "repeated"}).collect()
    assert [tuple(r) for r in rows] == [("en", "R", 1, 3, 2, 0, 2, 0, 0, 2)]


def runs_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000
                        for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_resampling_equals_brute_force(spark, sf_small):
    docs, target = documents(spark, sf_small), spark.read.parquet(f"{sf_small}/benchmark.parquet")
    runs = {r["doc_id"]: runs_of(r["text"]) for r in docs.collect()}
    corpus = Counter(b for _, found in runs.values() for b in found)
    wanted = Counter(b for r in target.collect() for b in runs_of(r["text"])[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000)
                                       / ((corpus[b] + 1) * (wanted.total() + 10_000)))) for b in range(10_000)]
    expected, ranked = {}, []
    for doc, (n_words, found) in runs.items():
        weight = sum(gain[b] for b in found)
        noise = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        expected[doc] = [len(found), weight, score, None]
        if n_words >= 20:
            ranked.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(ranked)[:5 * len(ranked) // 100], 1):
        expected[doc][3] = rank
    found = resampling.draw_similar(spark, docs, target).collect()
    assert len(found) == len(expected) and all(list(r)[1:] == expected[r["doc_id"]] for r in found)


def test_resampling_of_odd_rows(spark):
    text = " ".join(f"w{k}" for k in range(25))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (3, None)], "doc_id long, text string")
    rows = resampling.draw_similar(spark, docs, docs.limit(0), share=1).collect()
    assert sorted((r["rank"] is None, r["rank"]) for r in rows) == [(False, 1), (False, 2), (False, 3), (True, None)]
    assert resampling.draw_similar(spark, docs.limit(0), docs).count() == 0


MESSAGES = "thread_id long, message_id long, parent_id long, role string, text string, score double, place string"


def branches_of(rows):
    """Every path from a first message to one without a reply, by brute force."""
    by_key = {(r[0], r[1]): r for r in rows}
    answered = {(r[0], r[2]) for r in rows}
    for key, row in by_key.items():
        if key not in answered:
            path = []
            while row:
                path.insert(0, row)
                row = by_key.get((row[0], row[2]))
            yield path


def test_branches_equal_brute_force(spark):
    # Invented messages: a long thread, a bushy one and one whose first message is missing.
    rng = random.Random(5)
    rows = [(1, k, k - 1 if k else None, "user", f"t{k}", 0.5, "x") for k in range(70)]
    rows += [(2, k, rng.randrange(k) if k else None, rng.choice(["user", "assistant", None]),
              rng.choice(["<|end|>\n", "\\", "<|", "a\\<", None, "漢😀"]), rng.choice([None, 0.0, 1.0, 2.0]), "x")
             for k in range(60)]
    rows += [(None, 5, 99, "user", "orphan", 1.0, "x"), (None, 6, 5, "assistant", "<|text|>", 1.0, "x")]
    messages = spark.createDataFrame(rows, MESSAGES)
    branches = list(branches_of(rows))
    found = {(r["thread_id"], r["leaf_id"]): r for r in reply_trees.format_branches(spark, messages, best=None).select(
        "*", reply_trees.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert len(found) == len(branches)
    for path in branches:
        got = found[path[-1][0], path[-1][1]]
        assert [tuple(turn) for turn in got["turns"]] == [(m[3] or "", m[4] or "") for m in path]
        assert got["score"] == sum(m[5] or 0 for m in path)
        trained = [got["formatted"][s["start"]:s["end"]] for s in got["loss_spans"]]
        assert [re.sub(r"(?s)\\(.)", r"\1", t) for t in trained] == [m[4] or "" for m in path if m[3] == "assistant"]
    best = [r for r in reply_trees.format_branches(spark, messages, best=2).collect() if r["thread_id"] == 2]
    order = sorted((-sum(m[5] or 0 for m in path), path[-1][1]) for path in branches if path[0][0] == 2)
    assert sorted((r["rank"], r["leaf_id"]) for r in best) == [(k + 1, leaf) for k, (_, leaf) in enumerate(order[:2])]


def test_messages_outside_any_tree(spark):
    rows = [(1, 1, 2, "user", "a", 0.0, "x"), (1, 2, 1, "user", "b", 0.0, "x"), (1, 3, 3, "user", "c", 0.0, "x"),
            (1, None, None, "user", "d", 0.0, "x"), (1, 4, None, "user", "e", 0.0, "x"), (1, 4, None, "user", "e", 0.0, "x")]
    messages = spark.createDataFrame(rows, MESSAGES)
    assert [(r["leaf_id"], r["n_turns"]) for r in reply_trees.format_branches(spark, messages).collect()] == [(4, 1)]
    assert reply_trees.format_branches(spark, messages.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conversations_are_an_exact_round_trip(spark, data_root, folder):
    turns = spark.read.parquet(str(data_root / folder / "conversations.parquet"))
    said = defaultdict(list)
    for r in turns.collect():
        missing = tuple(r[name] is not None for name in ("turn", "role", "text"))
        key = [part for name, there in zip(("turn", "role", "text"), missing) for part in (there, r[name] or ("" if name != "turn" else 0))]
        said[r["conv_id"]].append((key, r["role"] or "", r["text"] or ""))
    found = conversation_digests(spark, turns).collect()
    assert len(found) == len(said)
    for r in found:
        rows = [row[1:] for row in sorted(said[r["conv_id"]])]
        trained = "".join(text for role, text in rows if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in rows)
        assert (r["n_turns"], r["turns_sha256"]) == (len(rows), hashlib.sha256(whole.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
