"""Hard negatives, source divergence and language names against brute force, SQL and held-out rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import divergence, hard_negatives, jobs, languages
from cairn.session import read_table
from tests.compare import assert_matches_sql, duckdb_rows

ROWS = "id long, vector array<float>, label int, anchor boolean, score int, block string"


def mined_by_hand(rows):
    """Every anchor compared with every row, one by one."""
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [[math.floor(256 * float(np.float32(x))) for x in r[1]] for r in usable]
    score = lambda i, j: sum(a * b for a, b in zip(whole[i], whole[j]))
    found = []
    for i, (anchor, _, label, marked) in enumerate(usable):
        if not marked:
            continue
        order = sorted((-score(i, j), usable[j][0], usable[j][2], j) for j in range(len(usable)) if j != i)
        for s, positive, *_ in [r for r in order if r[2] == label][:5]:
            negatives = [r for r in order if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            found += [(anchor, positive, rank, r[1], -s, -r[0]) for rank, r in enumerate(negatives, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0.05, 0.2) for _ in range(40)], rng.choice([0, 0, 0, 1, 2]), i % 10 == 0) for i in range(300)]
    common = rows[10][1]
    rows += [(i, common, i % 3, i % 40 == 0) for i in range(300, 400)]  # copies of one vector: ties everywhere
    rows += [(400, common[:7], 1, True), (401, [], 1, True), (402, [0.0] * 40, 0, True), (20, rows[20][1], 0, True)]
    rows += [(403, None, 1, True), (404, common, None, True), (405, [None, *common[1:]], 1, True), (None, common, 1, True)]
    return rows + [(406, [math.nan, *common[1:]], 1, True), (407, [math.inf, *common[1:]], 1, True), (408, [9e4, *common[1:]], 2, False), (409, common, 0, None)]


@pytest.mark.parametrize("chunk", [7, 4096])
def test_hard_negatives_equal_a_comparison_of_all_rows(spark, vectors, monkeypatch, chunk):
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", chunk)
    rows = spark.createDataFrame([(*r, 1, "x") for r in vectors], ROWS).repartition(5)
    found = hard_negatives.hard_negatives(rows)
    assert sorted(map(tuple, found.collect())) == mined_by_hand(vectors)
    assert hard_negatives.hard_negatives(rows.where("false")).count() == 0
    assert hard_negatives.hard_negatives(rows.withColumn("anchor", F.lit(False))).count() == 0


def test_rows_leave_the_search_before_all_dimensions_are_read():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-20, 20, (64, 1000)) * np.linspace(4, 0, 64).astype(int)[:, None]
    columns = {"ids": np.arange(1000), "labels": np.zeros(1000, int), "anchors": np.zeros(1000, bool), "vectors": vectors}
    block = hard_negatives._Block({"block": 0, "kind": "<i8", **{name: c.tobytes() for name, c in columns.items()}})
    anchor, seen = vectors[:, 5], []
    exact = anchor @ vectors
    block.prepare(np.abs(anchor))

    def stay(least, greatest):
        seen.append(len(least))
        return greatest >= exact[5]

    rows, scores = block.search(anchor, np.arange(1000), stay)
    assert rows.tolist() == np.flatnonzero(exact >= exact[5]).tolist() and scores.tolist() == exact[rows].tolist()
    assert seen[0] == 1000 and seen[-1] < 100


def test_scores_beyond_64_bits_are_refused(spark):
    rows = spark.createDataFrame([(1, [1e12, 0.5], 1, True, 1, "x"), (2, [1e12, 0.5], 1, True, 1, "x")], ROWS)
    with pytest.raises(Exception, match="64 bits"):
        hard_negatives.hard_negatives(rows).collect()


def test_job_mines_every_hundredth_embedding(spark, odd):
    rows = duckdb_rows("SELECT vec_id, embedding, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END, vec_id % 100 = 0 FROM embeddings", odd)
    assert sorted(map(tuple, jobs.mined_negatives(spark, odd).collect())) == mined_by_hand(rows)


@pytest.fixture(scope="module")
def sourced():
    words = "red Red green blue é1É x-y über ÜBER".split()
    rng = random.Random(4)
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "", None]), 1, "t") for _ in range(60)]
    rows += [(None, "en", "silent", 1, "t"), ("123 !", "de", "a", 1, "t"), ("once", "de", "b", 1, "t"), ("red " * 50_000, "en", "a", 1, "t")]
    return rows + rows[:5]


@pytest.mark.parametrize("cells", [20, 4_000_000])
def test_divergence_equals_a_comparison_of_all_terms(spark, sourced, tmp_path, monkeypatch, cells):
    monkeypatch.setattr(divergence, "_CELLS", cells)  # many parts of the vocabulary, or one
    docs = spark.createDataFrame(sourced, "text string, lang string, source string, n int, term string").repartition(3)
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    assert_matches_sql(divergence.source_divergence(docs), divergence.SOURCE_DIVERGENCE_SQL, str(tmp_path))
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_job_compares_sources_of_all_documents(spark, odd):
    assert_matches_sql(jobs.source_divergence(spark, odd), divergence.SOURCE_DIVERGENCE_SQL, odd)


def test_runs_of_equal_counts():
    starts, shares = divergence._runs(np.array([0, 0, 0, 3, 3, 0]), 10)
    assert starts.tolist() == [0, 3, 5] and shares.tolist() == [100_000_001, 400_000_001, 100_000_001]


def test_languages_of_held_out_documents(spark, sf):
    named = jobs.document_languages(spark, sf)
    actual = read_table(spark, sf, "documents").where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    rows = named.join(actual, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 100
    assert all(0 <= r.score <= 1 for r in rows)
    clear = [r for r in rows if r.language != "und"]
    assert len(clear) >= 0.9 * len(rows) and sum(r.lang == r.language for r in clear) >= 0.98 * len(clear)


def test_language_names_of_odd_rows(spark):
    german, english = "der Hund und die Katze sind nicht im Haus ", "the dog and the cat are not in the house "
    taught = spark.createDataFrame([(german * 3, "de"), (english * 3, "en"), (english * 4, "en"), (None, "fr"), ("12", "it"), (german, None)], "text string, lang string")
    learnt = languages.learn_languages(taught)
    assert [language.name for language in learnt] == ["en", "de"]
    texts = [(1, german), (2, english.upper()), (2, english), (3, None), (4, ""), (5, "12 + 3 ½"), (6, german * 5000), (None, german), (7, "漢")]
    docs = spark.createDataFrame([(i, t, "xx", 0.5) for i, t in texts], "doc_id long, text string, language string, score double")
    rows = sorted(((r.doc_id or 0, r.nearest, r.language) for r in languages.name_languages(docs, learnt).collect()))
    assert rows == [(0, "de", "de"), (1, "de", "de"), (2, "en", "en"), (2, "en", "en"), (3, "und", "und"), (4, "und", "und"), (5, "und", "und"), (6, "de", "de"), (7, "en", "und")]
    assert {r.nearest for r in languages.name_languages(docs, []).collect()} == {"und"}
    assert languages.name_languages(docs.where("false"), learnt).count() == 0
    assert [r.score for r in languages.name_languages(docs.where("doc_id = 1"), learnt[:1]).collect()] == [1.0]
