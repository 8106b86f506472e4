"""Toxicity, URL verdicts, personal data, licences and benchmark leaks."""

import csv
import random
import re

from pyspark.sql import functions as F

from vialflow.llm import words as word_columns
from vialflow.llm.decontamination import drop_contaminated, find_leaks
from vialflow.llm.license_scan import NOTICES, find_licenses
from vialflow.llm.pii import KINDS, SPAN, find_pii, known_matches
from vialflow.llm.toxicity import fit_toxicity, score_toxicity, train_and_score
from vialflow.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, hash string, words int"


def docs_of(spark, texts, first=0):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts, first)], DOCS)


def test_toxicity_separates_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/../sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/../sf0.1/labels.parquet")
    held_out = F.col("doc_id") % 4 == 1
    scores = train_and_score(spark, docs, labels, ~held_out).join(labels, "doc_id").where(held_out)
    rows = scores.select("toxic", (F.col("score") >= 0.3).alias("found")).collect()
    toxic = [r["found"] for r in rows if r["toxic"] == 1]
    clean = [r["found"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) / len(toxic) > 0.8 and sum(clean) / len(clean) < 0.02


def test_toxicity_of_odd_rows(spark):
    # Invented labels and texts.
    labelled = spark.createDataFrame([(1, None, 0), (None, "a b", 1), (2, "x", None)],
                                     "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled)
    rows = score_toxicity(spark, docs_of(spark, [None, "", "x " * 50_000, "x", "x"]), model).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert score_toxicity(spark, docs_of(spark, []), fit_toxicity(labelled.limit(0))).count() == 0


def test_rules_decide_urls_and_trees_the_rest(spark):
    urls = [None, "no scheme", "HTTP://A.Example.ORG/es/1?x=1", "http://example.org/en/12", "http://x.org/fr/1",
            "http://b.com/fr/9#top", "http://b.com/de/9", "http://org", "http://norg/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r for r in judge_urls(pages).collect()}
    assert [rows[i]["rule"] for i in range(9)] == [
        None, None, "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None]
    assert (rows[2]["host"], rows[2]["path"], rows[0]["host"]) == ("a.example.org", "/es/1", "")
    assert {r["verdict"] for r in rows.values()} == {"allow", "block"}
    assert judge_urls(pages.limit(0)).count() == 0


def test_trees_judge_unseen_urls(spark, data_root):
    """Fitted on half of the URLs that rules decide, the trees agree with the rules on
    most of the other half, clearly more often than the commoner verdict does."""
    pages = spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    decided = judge_urls(pages).where("rule is not null").select("page_id", F.col("verdict").alias("right"))
    known = pages.join(decided, "page_id").select("page_id", "url", (F.col("right") == "block").cast("double").alias("blocked"))
    held_out = F.crc32(F.col("page_id").cast("string")) % 2 == 0
    judged = judge_urls(known.where(held_out), rules=(), labelled=known.where(~held_out))
    rows = judged.join(known, "page_id").select((F.col("verdict") == "block").cast("int").alias("found"), "blocked").collect()
    right = sum(r["found"] == r["blocked"] for r in rows) / len(rows)
    assert right >= 0.9 and right > sum(r["blocked"] == 0 for r in rows) / len(rows) + 0.1


# The strict formats as plain patterns, applied one text at a time.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
         "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            fits = {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in match.group().split(".")),
                    "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}
            if fits[kind]:
                spans.append((match.start(), KINDS.index(kind), match.end()))
    return sorted(spans)


def test_strict_personal_data_equals_plain_patterns(spark, sf_small):
    # Invented addresses and numbers; none belongs to anyone.
    texts = [None, "", "é🙂 a@b.c%d@e.f x..y@z @q.r a@b", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4",
             "4111 1111 1111 1111 4111-1111-1111-1112", "+1 (555) 010-9999 +12 +1234567890123456", "9" * 30_000,
             "a" * 60_000 + "@x.y", "call (555) 010-9999", "bob [at] example [dot] com"]
    given = [r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    docs = docs_of(spark, texts + given)
    rows = {r["doc_id"]: r for r in find_pii(spark, docs).collect()}
    for i, text in enumerate(texts + given):
        assert [(s["start"], s["kind"], s["end"]) for s in rows[i]["strict_spans"]] == plain_spans(text)
        assert set(map(tuple, rows[i]["strict_spans"])) <= set(map(tuple, rows[i]["spans"]))
    assert find_pii(spark, docs.limit(0)).count() == 0


def luhn_card(rng, valid=True):
    """A made-up card number with a right or wrong last digit."""
    digits = [4] + [rng.randrange(10) for _ in range(14)]
    total = sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits))
    return "".join(map(str, digits)) + str((10 - total % 10 + (not valid)) % 10)


def test_trees_add_loose_formats_that_they_never_saw(spark, sf_mid):
    rng = random.Random(9)
    texts = []
    for k in range(300):        # invented strict data, right and wrong, to learn from
        card = luhn_card(rng, k % 2)
        texts.append(f"pay by card {card[:4]} {card[4:8]} {card[8:12]} {card[12:]} from host {rng.randrange(400)}.7.{k % 250}.1")
    right, wrong = luhn_card(rng), luhn_card(rng, False)
    dotted = [".".join(card[k:k + 4] for k in range(0, 16, 4)) for card in (right, wrong)]
    loose = {"server 2001:0db8:0000:0000:0000:ff00:0042:8329 down": 1, "address 2001:db8::8a2e:370:7334 is up": 1,
             f"my card is {dotted[0]} ok": 2, f"part number {dotted[1]} ok": None, "at 12:30:45 sharp": None,
             "std::vector and a::b": None, "write to jane [at] example [dot] org now": 0, "call 0049 301 4455 today": None}
    rows = {r["doc_id"]: r for r in find_pii(spark, docs_of(spark, texts + list(loose))).collect()}
    found = [[s["kind"] for s in rows[len(texts) + k]["spans"]] for k in range(len(loose))]
    assert found[:7] == [[] if kind is None else [kind] for kind in loose.values()][:7]


def test_every_strict_match_takes_part_in_the_fit(spark):
    # Invented addresses: 60,000 right ones and 20,000 with a part that is too large.
    found = F.expr("concat('10.0.', if(id % 4 = 0, '300', '7'), '.1')")
    span = F.struct(F.lit(0), F.lit(1), F.char_length(found), found, F.lit("host "), F.lit(True)).cast(SPAN)
    spans = spark.range(80_000).select(F.col("id").alias("doc_id"), span.alias("span"), (F.col("id") % 4 != 0).alias("valid"))
    known = known_matches(spans)
    assert {r["label"]: r["n"] for r in known.groupBy("label").agg(F.sum("matches").alias("n")).collect()} == {
        1.0: 60_000, 0.0: 20_000}
    assert known.count() <= 4
    assert 0.2 < known.where("held_out").agg(F.sum("matches")).first()[0] / 80_000 < 0.3


def test_positions_of_many_matches_in_one_text(spark):
    text = " ".join(f"u{k}@h{k}.org" if k % 3 else f"é 10.0.{k % 300}.1" for k in range(20_000))
    row = find_pii(spark, docs_of(spark, [text])).first()
    assert [(s["start"], s["kind"], s["end"]) for s in row["strict_spans"]] == plain_spans(text)


def test_licences_are_found_with_a_changed_word_only_if_enough_is_left(spark):
    texts = [None, "", "a " * 30_000 + "This work is licensed under the GNU general public license, version 3. b",
             "Released under the MIT License", "released under the mit licence",
             "Redistribution and use in source and binary forms with or without modification are permitted "
             "provided that these conditions are met", "Licensed under CC BY-NC 4.0."]
    found = {(r["doc_id"], r["license_id"]) for r in find_licenses(spark, docs_of(spark, texts)).collect()}
    assert found == {(2, "GPL-3.0"), (3, "MIT"), (6, "CC-BY-NC-4.0")}
    assert find_licenses(spark, docs_of(spark, [])).count() == 0


def test_short_notices_and_tags_are_found(spark):
    texts = ["x. All rights reserved.", "// SPDX-License-Identifier: MIT", "all rights are reserved",
             "SPDX-License-Identifier: AGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."]
    found = {(r["doc_id"], r["license_id"], r["first_word"]) for r in find_licenses(spark, docs_of(spark, texts)).collect()}
    assert found == {(0, "All-Rights-Reserved", 1), (1, "MIT", 0), (3, "AGPL-3.0", 0), (4, "LGPL-3.0", 0)}


def notice_texts(*names):
    with NOTICES.open(encoding="utf-8", newline="") as file:
        rows = [(r["license_id"], r["text"]) for r in csv.DictReader(file)]
    return [max((t for name, t in rows if name == wanted), key=len) for wanted in names]


def test_only_the_right_licence_and_version_is_named(spark):
    names = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC", "Apache-2.0"]
    texts = [f"# x y\n{text}\n code" for text in notice_texts(*names)]
    lines = {"This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
             "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1"}
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    found = {}
    for r in find_licenses(spark, docs_of(spark, [*texts, *lines, both])).collect():
        found.setdefault(r["doc_id"], set()).add(r["license_id"])
    expected = [{name} for name in [*names, *lines.values()]] + [{"MIT", "Apache-2.0"}]
    assert [found.get(k) for k in range(len(expected))] == expected


def test_given_licence_lines_are_found_like_by_plain_search(spark, sf_small):
    """The given documents hold whole licence lines, so a plain search finds them too."""
    lines = {"released under the mit license": "MIT", "all rights reserved": "All-Rights-Reserved",
             "licensed under the apache license version 2 0": "Apache-2.0", "licensed under cc by nc 4 0": "CC-BY-NC-4.0",
             "this work is licensed under the gnu general public license version 3": "GPL-3.0"}
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    expected = set()
    for r in docs.collect():
        words = " ".join(re.findall(r"[^\W_]+", (r["text"] or "").lower()))
        expected |= {(r["doc_id"], name) for line, name in lines.items() if f" {line} " in f" {words} "}
    assert {(r["doc_id"], r["license_id"]) for r in find_licenses(spark, docs).collect()} == expected and expected


def test_short_items_and_scripts_without_blanks(spark):
    # Invented sentences.
    items = ["患者は毎朝この薬を水と一緒に飲んでください。食後が望ましいです。", "请把试管放在冰箱里保存不要超过三天否则结果无效",
             "กรุณาเก็บยานี้ไว้ในที่แห้งและเย็นห่างจากเด็กเสมอ", "seven plain words stand in this item", "blue kettle sings", "two words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = [f"前文 text {item} more 后文" for item in items] + ["blue kettle never sings", "请把书放在桌子上"]
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs_of(spark, docs), benchmark).collect()}
    assert found == {(k, k) for k in range(5)}


def test_planted_excerpts_with_replaced_words_are_found(spark, sf_small):
    """At least nine of ten excerpts of 20 to 40 words, a tenth of them replaced."""
    rng = random.Random(3)
    benchmark = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    texts = {r["item_id"]: r["text"].split() for r in benchmark.collect() if len(r["text"].split()) >= 20}
    planted, items = [], []
    for k in range(150):
        item = rng.choice(sorted(texts))
        size = min(rng.randint(20, 40), len(texts[item]))
        at = rng.randint(0, len(texts[item]) - size)
        part = [f"x{k}" if rng.random() < 0.1 else word for word in texts[item][at:at + size]]
        planted.append(" ".join(["before"] * 5 + part + ["behind"] * 5))
        items.append(item)
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs_of(spark, planted), benchmark).collect()}
    assert sum((k, item) in found for k, item in enumerate(items)) >= 0.9 * len(items)


def test_leaks_tolerate_replaced_words(spark):
    words = [f"w{i}" for i in range(120)]
    changed = [w if i % 6 else "other" for i, w in enumerate(words)]
    items = spark.createDataFrame([(1, " ".join(words[:20])), (2, " ".join(words[20:])), (3, None), (4, "w1 w2")],
                                  "item_id long, text string")
    docs = docs_of(spark, [None, "", "x, " + ", ".join(words[:20]).upper(), " ".join(changed[:20]),
                           " ".join(words[:10]) + " y" * 20, " ".join(words[45:95]), " ".join(words[:20]), "w1 w2 " * 20_000])
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()}
    assert found == {(2, 1), (3, 1), (5, 2), (6, 1)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 1, 4, 7}
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_excerpts_of_long_items_are_leaks_at_every_offset(spark):
    words = [f"w{i}" for i in range(100)]
    short = [f"s{i}" for i in range(20)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(short))], "item_id long, text string")
    excerpts = [words[at:at + n] for n in (13, 39, 50) for at in range(101 - n)]
    texts = [" ".join(["x", "y", *part, "z"]) for part in excerpts]
    rows = {r["doc_id"]: r for r in find_leaks(docs_of(spark, texts), items).collect()}
    assert len(rows) == len(texts)
    assert all(r["item_id"] == 1 and r["share"] >= 0.8 and r["n_words"] >= 13 for r in rows.values())
    # An inserted word, one left out, and too little of an item.
    texts = [" ".join(t) for t in (words[:25] + ["new"] + words[25:50], short[:10] + ["new"] + short[10:],
                                   short[:10] + short[11:], words[30:40] + ["new"] * 20)]
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs_of(spark, texts), items).collect()}
    assert found == {(0, 1), (1, 2), (2, 2)}


def test_tables_are_broadcast_by_their_bytes(spark, monkeypatch):
    monkeypatch.setattr(word_columns, "BROADCAST_BYTES", 10_000)
    few = spark.range(20).select("id", F.split(F.repeat(F.lit("word "), 100), " ").alias("words"))

    def is_sent(df):
        joined = spark.range(5).join(word_columns.small_enough_to_broadcast(df), "id")
        return "strategy=broadcast" in joined._jdf.queryExecution().logical().toString()

    assert is_sent(few.select("id")) and not is_sent(few)
    # Leaks are the same when nothing may be sent.
    monkeypatch.setattr(word_columns, "BROADCAST_BYTES", 0)
    passage = " ".join(f"w{i}" for i in range(60))
    items = spark.createDataFrame([(1, passage), (None, passage[100:])], "item_id long, text string")
    rows = find_leaks(docs_of(spark, ["x " + passage[:90], passage, "y"]), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 1), (1, 1), (1, None)}
