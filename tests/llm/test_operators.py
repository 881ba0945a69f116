"""The training-data operators on small rows, against brute force, round trips and stated values."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairn.llm import archives, decontamination, licenses, near_duplicates, packing, quality, records, rollups, scoring, sharding
from cairn.llm.tokens import encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, lang string, source string, n_chars long, sequence_id long, h string"


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(seed, n):
    """Made-up words in sentences."""
    rng = random.Random(seed)
    return " ".join(rng.choice(("on", "the", "ta", "ré", "is")) + str(rng.randint(0, 400)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    return [
        (1, base), (2, base), (3, base.replace("on", "On")), (4, base + " and one more"), (5, prose(2, 90)),
        (6, None), (7, ""), (8, " \t\n "), (9, "one"), (10, "One"), (11, "two words"), (12, prose(3, 30_000)),
        (13, "a  b\n\n\n c\t\td  \r\n<|endoftext|> \x1c é漢 "), (14, prose(2, 90) + " x"), (None, "no id here"), (5, prose(2, 90)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 7, "h") for i, t in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def bpe():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def folder(tmp_path):
    return f"file://{tmp_path}"


def test_word_by_word_encoding_equals_whole_text_encoding(bpe):
    rng, encode = random.Random(5), encoder(tokenizer_file("byte_bpe_50k.json")).encode
    letters = [*" \n\t\r\x1c\x85\xa0 ab'sé1!.,<|endoftext|>漢\x0b", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 14)))
        assert np.frombuffer(encode(text), "<u4").tolist() == bpe(text), repr(text)


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_records_come_back_in_order(spark, docs, texts, bpe, folder, id_bytes):
    index = records.write_token_records(docs, folder, tokenizer_file("byte_bpe_50k.json"), 2, id_bytes)
    rows = records.read_token_records(spark, folder).orderBy("start").collect()
    ordered = sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in rows] == [i for i, _ in ordered]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [bpe(t) + [2] for _, t in ordered]
    sizes = [len(bpe(t)) + 1 for _, t in ordered]
    assert [r.start for r in rows] == np.cumsum([0, *sizes[:-1]]).tolist()
    (one,) = records.read_token_records(spark, folder, index.where("doc_id = 9")).collect()
    assert np.frombuffer(one.ids, "<u4").tolist() == [*bpe("one"), 2]


def test_damaged_records_are_refused():
    data = bytearray(records.frame(b"12345678"))
    assert records.unframe(bytes(data)) == b"12345678"
    for i in range(len(data)):
        damaged = bytearray(data)
        damaged[i] ^= 1
        with pytest.raises(ValueError):
            records.unframe(bytes(damaged))


def test_packing_holds_every_token_once_without_gaps(docs, texts, bpe):
    rows = packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer_file("byte_bpe_50k.json"), 2, 64, with_ids=True).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        ids[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts:
        if i is not None:
            pieces = sorted(ids[i])
            assert sum((p[3] for p in pieces), []) == bpe(text) + [2]
            assert all(p[2] == 64 for p in pieces[1:])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1


def test_bound_never_exceeds_a_packing_and_proves_easy_ones():
    rng = np.random.default_rng(3)
    for top in (20, 60, 100):
        lengths = rng.integers(1, top + 1, 200)
        bins, places, _ = packing.best_fit_decreasing(lengths, 100)
        assert packing.fewest_bins(np.bincount(lengths, minlength=101), 100) <= len(set(bins.tolist()))
    assert packing.fewest_bins(np.bincount([60] * 7, minlength=101), 100) == 7
    assert packing.fewest_bins(np.bincount([34] * 9, minlength=101), 100) == 5


def test_exchange_between_groups_saves_sequences(spark, folder):
    spark.range(400).select(F.col("id").alias("item"), (F.pmod(F.xxhash64("id"), F.lit(60)) + 1).alias("length")).write.parquet(folder + "/p")
    pieces = spark.read.parquet(folder + "/p")
    used = packing.place_pieces(pieces, 100, group_size=20).join(pieces, "item")
    assert used.count() == 400
    total = pieces.agg(F.sum("length")).first()[0]
    assert used.select("sequence_id").distinct().count() <= -(-total // 100) + 1


def test_scores_are_those_of_the_bigram_model(docs, texts):
    training = lambda i: i is not None and i % 3 != 0
    rows = scoring.score_texts(docs.withColumn("training", F.col("doc_id") % 3 != 0), 0.3).collect()
    words, pairs, contexts = Counter(), Counter(), Counter()
    for i, text in texts:
        if training(i):
            tokens = [*words_of(text), None]
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
            contexts.update(tokens)
    n, v = sum(words.values()), len(words)
    expected = []
    for i, text in texts:
        tokens = [*words_of(text), None]
        base = [(words[w] + 1) / (n + v + 1) for w in tokens]
        score = [0.3 * pairs[a, b] / contexts[a] + 0.7 * p if contexts[a] else p for a, b, p in zip([None, *tokens], tokens, base)]
        expected.append((i, len(tokens), sum(words[w] > 0 for w in tokens), n, np.log10(base).sum(), np.log10(score).sum()))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    for got, want in zip(sorted(map(tuple, rows), key=key), sorted(expected, key=key), strict=True):
        assert got == pytest.approx(want)


def test_archives_return_all_pages_in_order(spark, folder):
    pages = [(1, "http://www.b.org/x", "same"), (2, "https://a.org/y?q=1#z", "same"), (3, None, None), (4, "http://a.org/y?q=1", "other é"), (5, "a b\r\nc", ""), (6, "http://a.org", "x" * 300_000)]
    frame = spark.createDataFrame([(*p, "e") for p in pages], "page_id long, url string, html string, digest string").repartition(4)
    index = archives.write_archives(frame.withColumn("captured_at", F.lit("2026-01-02").cast("timestamp")), folder)
    rows = {r.page_id: r for r in archives.read_captures(spark, index).collect()}
    keeper = {}
    for i, _, html in pages:
        keeper[html or ""] = i
    for i, _, html in pages:
        r, whole = rows[i], (html or "").encode()
        assert r.payload_bytes == len(whole)
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, whole) if keeper[html or ""] == i else ("revisit", keeper[html or ""], None))
    keys = [r.url_key for r in index.select("url_key", F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i")).orderBy("f", "i").collect()]
    assert keys == sorted(keys) and keys[-1] == "org,b)/x" and "org,a)/y?q=1" in keys


def test_loser_tree_merges_like_sorting():
    rng = random.Random(2)
    for k in range(9):
        runs = [sorted(rng.randint(0, 9) for _ in range(rng.randint(0, 7))) for _ in range(k)]
        assert list(archives.merge_runs(runs)) == sorted(sum(runs, []))


def test_lines_that_fail(spark):
    good = ["It rained.", "It rained.         ", 'He said "no!")’  \t ', "one two three four five six seven eight", "他来了。", ""]
    bad = ["Home", "Home. Next", "please log in to see more of this page.", "SIGN UP today.", "a | b | c | d.", "# # x."]
    judged = spark.createDataFrame([(line, line in bad) for line in good + bad], "line string, bad boolean")
    found = judged.select("line", "bad", quality.line_fails(F.col("line"), F.lit(True)).alias("fails")).collect()
    assert [r.line for r in found if r.fails != r.bad and r.line] == []


def test_quality_statistics_and_cleaning(spark, docs, texts):
    menu = "Home | News | Sport | Shop | About"
    long = "\n".join(prose(9, 20) for _ in range(1)) + "\n" + prose(8, 60) + "\n" + menu + "\nAccept all cookies to go on.\n" + prose(8, 60)
    extra = [(20, long), (21, "\n".join([menu] * 40)), (22, "go " * 80)]
    frame = docs.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    rows = quality.assess(frame).collect()
    wanted = Counter()
    for i, text in [*texts, *extra]:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        wanted[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)] += 1
    assert Counter((r.row.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows) == wanted
    by_id = {r.row.doc_id: r for r in rows}
    assert by_id[1].kept and by_id[1].clean_text == by_id[2].clean_text == texts[0][1]
    assert by_id[22].base_failed and not by_id[21].kept and not by_id[6].kept
    assert menu not in by_id[20].clean_text and "cookies" not in by_id[20].clean_text


def test_rollup_follows_changes_and_ignores_repeats(spark, docs, texts, bpe, folder):
    counts = rollups.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), "v1").withColumns({"op": F.lit("insert"), "old_tokens": F.lit(0)})
    for _ in range(2):
        rollups.commit_batch(counts, folder, "first")
    total = sum(len(bpe(t)) for _, t in texts)
    assert [tuple(r) for r in rollups.totals(spark, folder).collect()] == [("s", "en", "v1", len(texts), total)]
    rows = [("s", "en", "v1", "delete", 5, None), ("s", "en", "v1", "revise", 3, 10), (None, None, "v1", "insert", 4, None)]
    rollups.commit_batch(spark.createDataFrame(rows, "source string, lang string, tokenizer_version string, op string, tokens long, old_tokens long"), folder, "second")
    assert {tuple(r) for r in rollups.totals(spark, folder).collect()} == {("s", "en", "v1", len(texts) - 1, total - 12), (None, None, "v1", 1, 4)}


def test_license_notices_are_told_from_other_senses(spark, docs):
    rows = [
        (30, prose(1, 20) + "\nReleased under the MIT License.\n" + prose(2, 20)), (31, "Licensed under the Apache License, Version 2.0."),
        (32, "This work is licensed under the GNU General Public License, version 3."), (33, "She lost her license to drive a truck."),
        (34, "All rights reserved."), (35, "The bar is licensed until ten."),
    ]
    found = licenses.find_licenses(docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(30, 1, "mit"), (31, 0, "apache"), (32, 0, "gpl"), (34, 0, "all-rights-reserved")}


def test_wrapped_and_short_license_notices_are_found(spark, docs):
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    rows = [(50, prose(3, 20) + "\n \n" + gpl + "\n\n" + prose(4, 20)), (51, bsd), (52, "Released under CC BY-SA 4.0."), (53, "This work is dedicated to the public domain under CC0.")]
    found = licenses.find_licenses(docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(50, 2, "gpl"), (51, 0, "bsd"), (52, 0, "cc-by-sa"), (53, 0, "public-domain")}


#: Notices worded otherwise than the templates, and lines made up for the test that only speak of licences.
HELD_OUT_NOTICES = {
    "mit": ("// SPDX-License-Identifier: MIT", "This library is MIT licensed.", "The code is released under the MIT license."),
    "isc": ("Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",),
    "epl": ("This program is made available under the terms of the Eclipse Public License 2.0", "# SPDX-License-Identifier: EPL-2.0"),
    "boost": ("Distributed under the Boost Software License, Version 1.0. (See the file LICENSE)",),
    "gpl": (" * SPDX-License-Identifier: GPL-2.0-only", "This program is licensed under the GNU General Public License, version 3."),
    "apache": ("The files are licensed under the Apache License, Version 2.0",),
}
NO_NOTICES = (
    "The Apache License is often compared with others in lectures.", "Which license should a young project choose?", "He wrote a book about the history of public licenses.",
    "Eclipse and Boost are names of well known software.", "The program is distributed at the entrance of the theatre.", "Permission to enter the building is granted by the porter.",
)


def test_held_out_notices_are_found_and_named(spark, docs):
    notices = [(family, text) for family, texts in HELD_OUT_NOTICES.items() for text in texts]
    rows = [(i, text) for i, text in enumerate([text for _, text in notices] + list(NO_NOTICES), 1000)]
    found = licenses.find_licenses(docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    named, right = {(r.doc_id, r.family) for r in found}, {(i, family) for i, (family, _) in enumerate(notices, 1000)}
    recall, precision = len(named & right) / len(right), len(named & right) / len(named)
    assert recall == 1 and precision == 1, (recall, precision, right - named, named - right)


def test_no_notice_is_without_a_cue():
    for template in (text for texts in licenses.TEMPLATES.values() for text in texts):
        words = [w for w in re.split(r"[^a-z0-9.-]+|[.](?!\d)", template.lower()) if w]
        terms = {*words, *zip(words, words[1:])}
        left = [t for t in terms if not any(c in (t if isinstance(t, tuple) else (t,)) for c in licenses.cues(0.6))]
        assert len(left) < 0.6 * len(terms)


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


@pytest.mark.parametrize("block_size", [2, near_duplicates.BLOCK_SIZE])
def test_near_duplicates_equal_brute_force(spark, docs, texts, block_size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIZE", block_size)
    rng, rows = random.Random(4), [(i, t) for i, t in texts if i is not None]
    hub = prose(50, 200).split()
    for i in range(100, 160):  # copies alike to their source but not all to each other
        copy = list(hub)
        for at in rng.sample(range(200), 2 if i > 100 else 0):
            copy[at] = f"new{i}"
        rows.append((i, " ".join(copy)))
    for i in range(200, 215):  # a chain in which each text is alike to its neighbours only
        hub[(i - 200) * 13 + 5] = hub[(i - 200) * 13 + 11] = f"new{i}"
        rows.append((i, " ".join(hub)))
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 85).distinct().collect()
    assert {tuple(r)[:4] for r in got} == {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}
    (unnamed,) = near_duplicates.near_duplicate_groups(docs).where("doc_id IS NULL").collect()
    assert unnamed.kept and unnamed.component_id is None


def test_filter_keeps_all_wanted_texts_and_few_others(spark):
    keys = spark.range(20_000).selectExpr("id AS doc_id", "xxhash64(id) AS text_hash", "'x' AS text")
    found = {r.doc_id for r in near_duplicates._likely(keys, keys.where("doc_id % 7 = 0")).collect()}
    assert found >= set(range(0, 20_000, 7)) and len(found) < 2_900


@pytest.fixture
def scattered(spark):
    """Have shuffled rows stay in 64 partitions, most of them with a row or none."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_alike_texts_are_linked_across_partitions(spark, scattered):
    text = prose(77, 300)
    rows = spark.createDataFrame([(1, text), (2, text + " more")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()] == [1, 1]


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    import corpus_pipeline

    text, other = prose(78, 200), prose(79, 200)
    rows = [(3, text), (5, text + " more"), (5, other), (6, other + " more"), (None, text), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs).where("n_shingles > 0 AND doc_id IS NOT NULL").collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in groups) == [(3, 3, True), (5, 3, False), (5, 5, True), (6, 5, False)]
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in docs.collect() if (r.doc_id, r.text) not in (rows[1], rows[3]))


def test_pairs_at_the_threshold_are_found_in_large_regions(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION_SIZE", 1)
    rows = []
    for i in range(0, 600, 2):  # 175 of 217 shingles in common
        text = prose(1000 + i, 200).split()
        rows += [(i, " ".join(text)), (i + 1, " ".join(text[:-21] + [f"new{k}" for k in range(21)]))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_shards_fit_and_lose_nothing(spark, docs, texts, folder):
    many = docs.unionByName(spark.range(1000, 1400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 100).alias("text"), *[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes[2:]]))
    directory = sharding.write_shards(many, folder, 5000).collect()
    back = spark.read.parquet(folder + "/shards").select("shard", "row.*")
    assert sorted(map(str, back.drop("shard").collect())) == sorted(map(str, many.collect()))
    sizes = back.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert all(r.n <= 5000 or r.rows == 1 or r.n > 100_000 for r in sizes)
    assert {r.shard: r.n for r in sizes} == {r.shard: r.n_bytes for r in directory}


def test_shards_of_long_texts_split_until_they_fit(spark, folder):
    long = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 3000).alias("text"))
    same = spark.range(3).select(F.lit(-1).cast("long").alias("doc_id"), F.repeat(F.lit("y"), 3000).alias("text"))
    directory = sharding.write_shards(long.unionByName(same), folder, 5000)
    rows = spark.read.parquet(folder + "/shards").select("shard", "row.doc_id").collect()
    assert sorted(r.doc_id for r in rows) == [-1] * 3 + list(range(600))
    assert sorted(Counter(r.shard for r in rows).values()) == [1] * 600 + [3]
    assert {r.shard: r.n_rows for r in directory.collect()} == Counter(r.shard for r in rows)


def test_test_items_are_found_inside_long_texts(spark, docs):
    item = prose(70, 40)
    changed = " ".join("zz" if i == 20 else w for i, w in enumerate(item.replace("on", "ON").split()))
    items = spark.createDataFrame([(1, item), (2, prose(71, 100)), (3, "too short"), (4, None), (None, item)], "item_id long, text string")
    rows = [(40, prose(72, 9000) + " " + item + " " + prose(73, 50)), (41, changed), (42, " ".join(item.split()[:20])), (43, prose(71, 100) + " " + item)]
    found = decontamination.find_test_items(docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string")), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(40, 1), (41, 1), (43, 1), (43, 2)}


def test_empty_tables_give_empty_results(spark, empty, folder):
    bpe = tokenizer_file("byte_bpe_50k.json")
    records.write_token_records(empty, folder + "/r", bpe, 2)
    results = [
        records.read_token_records(spark, folder + "/r"), packing.pack_documents(empty, bpe, 2, 64), scoring.score_texts(empty.withColumn("training", F.lit(True))),
        quality.assess(empty), near_duplicates.near_duplicate_groups(empty), sharding.write_shards(empty, folder + "/s", 100), licenses.find_licenses(empty),
        decontamination.find_test_items(empty, empty.withColumnRenamed("doc_id", "item_id")),
        archives.write_archives(empty.selectExpr("doc_id AS page_id", "text AS url", "text AS html", "current_timestamp() AS captured_at"), folder + "/w"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_jobs_and_pipeline_run_over_whole_tables(spark, data_root):
    import corpus_pipeline
    from cairn.llm import jobs

    sf = f"{data_root}/sf0.001"
    n = spark.read.parquet(f"{sf}/documents.parquet").count()
    assert jobs.document_shards(spark, sf).count() == n and jobs.document_quality(spark, sf).count() == n
    packed = corpus_pipeline.run(spark, sf)
    assert 0 < packed.select("doc_id").distinct().count() < n
