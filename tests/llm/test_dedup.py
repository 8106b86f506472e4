"""Deduplication, sharding and packing against brute force and round trips."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vialflow.llm import exact_dedup, packing, simhash_dedup, suffix_dedup
from vialflow.llm.exact_dedup import build_directory, build_index, drop_exact_duplicates, exact_duplicates
from vialflow.llm.sharding import assign_shards, fill_table

DOCS = "doc_id long, text string, key string, print int"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


def given_texts(spark, folder):
    return [r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()]


def test_exact_groups(spark):
    texts = ["a b", "ab", "a  b ", None, "", " \t", "ba", "x" * 100_000, "a b"]
    docs = docs_of(spark, texts)
    rows = {r["doc_id"]: r for r in exact_duplicates(spark, docs, bucket_entries=1).collect()}
    assert [rows[i]["keep_id"] for i in range(9)] == [2, 2, 2, 5, 5, 5, 6, 7, 8]
    assert rows[0]["group_size"] == 3 and rows[0]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()
    kept = drop_exact_duplicates(spark, docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 5, 6, 7, 8}
    assert exact_duplicates(spark, docs.limit(0)).count() == 0
    assert drop_exact_duplicates(spark, spark.createDataFrame([(None, "q"), (None, "q")], "doc_id long, text string")).count() == 1


def test_directory_splits_overfull_buckets(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"))
    directory = build_directory(keys, bucket_entries=400)
    sizes = (keys.withColumn("cell", F.shiftrightunsigned("key", 48).cast("int")).join(directory, "cell")
             .groupBy("depth", "bucket").count().collect())
    assert sum(r["count"] for r in sizes) == 5000 and max(r["count"] for r in sizes) < 450 and len(sizes) > 12


def test_texts_that_share_a_key_are_chained(spark, monkeypatch):
    # Keys of one bit make nearly all texts collide.
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *names: F.length(*names) % 2)
    texts = ["aa", "bb", "a a", "c", "d", "c ", "", None]
    docs = docs_of(spark, texts)
    rows = {r["doc_id"]: r for r in exact_duplicates(spark, docs).collect()}
    assert [rows[i]["keep_id"] for i in range(8)] == [2, 1, 2, 5, 4, 5, 6, 6]
    assert [rows[i]["group_size"] for i in range(8)] == [2, 1, 2, 2, 1, 2, 2, 2]


def test_exact_groups_equal_brute_force(spark, sf_small):
    texts = given_texts(spark, sf_small)
    texts += [f" {text}\n" for text in texts[:50] if text]
    groups = {}
    for i, text in enumerate(texts):
        plain = "".join(c for c in text or "" if c not in " \t\n\v\f\r")
        groups.setdefault(plain, []).append((-len(text or ""), i))
    expected = {i: (min(rows)[1], len(rows), hashlib.sha256(plain.encode()).hexdigest())
                for plain, rows in groups.items() for _, i in rows}
    found = exact_duplicates(spark, docs_of(spark, texts), bucket_entries=20).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in found} == expected
    assert len(found) == len(texts)


def test_one_task_owns_each_bucket(spark):
    texts = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(1).alias("chars"), F.col("id").cast("string").alias("plain"))
    directory = build_directory(texts.select(F.xxhash64("plain").alias("key")), bucket_entries=200)
    owners = build_index(texts, directory).withColumn("task", F.spark_partition_id()).groupBy("bucket").agg(
        F.count_distinct("task").alias("tasks"), F.sum(F.size("chain")).alias("held")).collect()
    assert len(owners) > 12 and {r["tasks"] for r in owners} == {1} and sum(r["held"] for r in owners) == 3000


def test_near_duplicate_components_equal_brute_force(spark, sf_small):
    texts = [None, "", "one two", "One  TWO", *given_texts(spark, sf_small)]
    rows = {r["doc_id"]: r for r in simhash_dedup.simhash_components(spark, docs_of(spark, texts)).collect()}
    prints = [rows[i]["print"] & (2**64 - 1) for i in range(len(texts))]
    group = list(range(len(texts)))
    for _ in group:
        before = list(group)
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
        if group == before:
            break
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert prints[0] == prints[1] == 0 and prints[2] == prints[3]
    assert simhash_dedup.simhash_components(spark, docs_of(spark, [])).count() == 0


def test_close_fingerprints_always_share_a_key():
    rng = random.Random(5)
    for _ in range(500):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        keys, rows = simhash_dedup.golay_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_crowded_keys_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "CELL_ROWS", 7)
    prints = spark.createDataFrame([(1 << k,) for k in range(62)], "print long")
    links = simhash_dedup.link_fingerprints(prints).collect()
    reached, waiting = {1}, [1]
    while waiting:
        node = waiting.pop()
        for a, b in links:
            for x, y in ((a, b), (b, a)):
                if x == node and y not in reached:
                    reached.add(y)
                    waiting.append(y)
    assert len(reached) == 62


def test_suffix_array_is_sorted():
    rng = random.Random(2)
    for _ in range(200):
        text = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 50))]
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_dedup.suffix_array(np.array(text, np.int64)).tolist() == expected


@pytest.mark.parametrize("hot_blocks", [suffix_dedup.HOT_BLOCKS, 1])
def test_repeated_strings_equal_brute_force(spark, sf_small, monkeypatch, hot_blocks):
    monkeypatch.setattr(suffix_dedup, "HOT_BLOCKS", hot_blocks)
    rng = random.Random(4)
    shared = "".join(rng.choice("abcdé ") for _ in range(400))
    texts = [None, "", "z" * 350, shared, "q" + shared[150:290] + "r", shared[:99], shared, "zz" * 60,
             *given_texts(spark, sf_small)]
    rows = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(spark, docs_of(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        keep = np.ones(len(data), bool)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                keep[at:at + 100] = False
            seen.add(window)
        left = bytes(b for b, k in zip(data, keep) if k)
        assert (bytes(rows[i]["kept"]), rows[i]["n_removed"]) == (left, len(data) - len(left))
        assert rows[i]["n_spans"] == int((np.diff(np.append(1, keep.astype(int))) == -1).sum())


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    table, fewer = fill_table(names), fill_table(names[:-1])
    sizes = Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    moved = sum(a != b for a, b in zip(table, fewer) if a != "s19")
    assert moved < 0.1 * len(table)
    placed = assign_shards(spark, docs_of(spark, ["a"] * 50).withColumn("none", F.lit(None).cast("long")), "none", names)
    assert placed.count() == 50 and placed.select("shard").distinct().count() == 1
    with pytest.raises(ValueError):
        fill_table(["a", "a"])


def test_packed_tokens_round_trip(spark, sf_small):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a \n  b  c<|endoftext|>'s", "word " * 20_000, *given_texts(spark, sf_small)]
    rows = packing.pack_documents(spark, docs_of(spark, texts), path).collect()
    exact = Tokenizer.from_file(path)
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [x for _, piece in sorted(pieces[i]) for x in piece]
        assert ids == exact.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0      # full, or a power of two
    assert packing.pack_documents(spark, docs_of(spark, []), path).count() == 0


def test_open_sequences_stay_bounded(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN", 5)
    packer = packing.SumOfSquaresPacker(64)
    done = [s for i in range(200) for s in packer.add(i, np.ones(40, "<u4")) if packer.levels.sum() <= 6]
    done += list(packer.finish())
    assert sum(len(p.ids) for s in done for p in s) == 200 * 40
