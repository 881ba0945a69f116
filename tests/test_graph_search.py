"""Reporting lines, related posts and the search index against brute force on small
tables made up for these tests, with circles, very active clients and odd texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from cairn.plans import board_search, reporting


def walked(rows):
    """Level, direct and all reports of each number, by walking from every one."""
    numbers = {e for e, _ in rows}
    below = defaultdict(set)
    for e, m in rows:
        if m is not None and m != e and m in numbers:
            below[m].add(e)

    def distances(start):
        found, edge = {start: 0}, [start]
        while edge:
            edge = [b for a in edge for b in below[a] if found.setdefault(b, found[a] + 1) == found[a] + 1 and b != start]
            edge = list(dict.fromkeys(edge))
        return found

    from_top = [distances(e) for e, m in set(rows) if m is None]
    level = lambda e: min((d[e] for d in from_top if e in d), default=None)
    return {e: (level(e), len(below[e]), len(distances(e)) - 1) for e in numbers}


@pytest.mark.parametrize("seed", [1, 2])
def test_reporting_lines_equal_a_walk_from_every_number(spark, seed):
    rng = random.Random(seed)
    rows = [(1, None), (2, 1), (2, 1), (3, 2), (4, 3), (3, 4), (5, 5), (6, 7), (7, 8), (8, 6), (9, 99), (10, 9), (11, 3), (11, None), (12, 11)]
    rows += [(100 + i, 100 + rng.randint(0, 30)) for i in range(40)] + [(100, 12)]
    got = reporting.reporting_lines(spark.createDataFrame(rows, "empno long, mgr long")).collect()
    assert {r.empno: (r.level, r.direct_reports, r.all_reports) for r in got} == walked(rows)
    assert len(got) == len({e for e, _ in rows})


def test_reporting_lines_without_anyone_to_lead(spark):
    staff = spark.createDataFrame([(1, None), (2, 9)], "empno long, mgr long")
    assert sorted(map(tuple, reporting.reporting_lines(staff).collect())) == [(1, 0, 0, 0), (2, None, 0, 0)]
    assert reporting.reporting_lines(staff.where("false")).count() == 0


POSTS = [
    (1, "Apple <b>pie</b>", "an apple, an APPLE; naïve 한글 x<y"), (2, None, "<script>apple</script>"), (3, "", "a < b"),
    (4, "<only tags>", None), (5, "été 12-34", "<a\nhref='pie'>pie</a>pie"), (6, "the apple", "apple" + " apple" * 2000),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = f"file://{tmp_path_factory.mktemp('search')}/index"
    board_search.write_search_index(spark.createDataFrame(POSTS, "seq long, subject string, content string"), path)
    return path


def test_index_holds_every_word_of_every_post(spark, index):
    plain = lambda text: re.sub("<[^>]*>", " ", text or "")
    words = {seq: Counter(re.findall(r"(?:[^\W_]|́)+", f"{plain(s)} {plain(c)}".lower())) for seq, s, c in POSTS}
    holding = Counter(word for counts in words.values() for word in counts)
    want = {(word, seq): (n, n * math.log(len(POSTS) / holding[word])) for seq, counts in words.items() for word, n in counts.items()}
    got = {(r.word, r.seq): (r.occurrences, r.weight) for r in spark.read.parquet(index).collect()}
    assert got.keys() == want.keys() and want["apple", 6][0] == 2002
    assert all(got[key][0] == n and math.isclose(got[key][1], weight, abs_tol=1e-12) for key, (n, weight) in want.items())


def test_a_search_reads_only_the_folders_of_its_words(spark, index):
    found = board_search.word_postings(spark, index, ["pie"])
    assert sorted((r.seq, r.occurrences) for r in found.collect()) == [(1, 1), (5, 2)]
    opened = {r.f for r in spark.read.parquet(index).select("bucket", F.input_file_name().alias("f")).where(F.col("bucket") == found.sparkSession.range(1).select(board_search._bucket(F.lit("pie"))).first()[0]).collect()}
    assert len(opened) == 1 < len(spark.read.parquet(index).inputFiles())
    plan = found._jdf.queryExecution().explainString(found.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
    assert "PushedFilters: [" in plan and "word" in plan.split("PushedFilters: [")[1].split("]")[0]


def test_posts_are_ranked_by_the_weight_of_their_words(spark, index):
    assert [r.seq for r in board_search.search_posts(spark, index, "APPLE <i>pie</i>!").collect()] == [6, 1, 5, 2]  # 3 ln 2 + ln 3 is above 2 ln 3
    assert [r.seq for r in board_search.search_posts(spark, index, "apple", k=1).collect()] == [6]
    assert board_search.search_posts(spark, index, "absent").count() == 0
