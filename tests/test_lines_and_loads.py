"""Taxi, case, word and staff-load parsing on hand-written lines, and the case
jobs against a brute-force decoding in plain Python."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import functions as F
from cairn.plans import cases as case_plans
from cairn.plans import flights as flight_plans
from cairn.plans import words
from cairn.session import read_table, work_dir
from cairn.sources import cases, staff_load
from tests.helpers import binary_line_table, line_table


def test_euc_kr_decoding_drops_single_bytes(spark):
    # Made-up bytes: valid Hangul, a cut character before a comma, a stray byte.
    hangul = "가나".encode("euc_kr")
    lines = binary_line_table(spark, {"c.csv": [hangul + b",\xb0,x", b"a\xff,b"]})
    got = [r["text"] for r in cases.decoded_case_lines(lines).orderBy("line_id").collect()]
    assert got == ["가나,,x", "a,b"]


def test_euc_kr_hangul_filler_is_one_character(spark):
    # Made-up bytes: the Hangul filler alone, before ASCII, in an 8-byte run of
    # jamo codes, and before a cut character.
    lines = binary_line_table(
        spark,
        {"c.csv": [b"\xa4\xd4", b"\xa4\xd4x,y", b"\xa4\xd4\xa4\xb1\xa4\xbf\xa4\xd4", b"\xa4\xd4\xb0,z"]},
    )
    got = [r["text"] for r in cases.decoded_case_lines(lines).orderBy("line_id").collect()]
    assert got == ["\u3164", "\u3164x,y", "\u3164\u3141\u314f\u3164", "\u3164,z"]
    # Valid lines decode and encode back to the same bytes.
    assert got[2].encode("euc_kr") == b"\xa4\xd4\xa4\xb1\xa4\xbf\xa4\xd4"


def _brute_force_cases(rows):
    months, areas = collections.Counter(), collections.Counter()
    for line_no, raw in rows:
        if line_no == 1:
            continue
        f = bytes(raw).decode("euc_kr", "ignore").split(",")
        if len(f) < 14:
            continue
        m = re.fullmatch(r"([0-9]+)-([0-9]+)-([0-9]+)", f[1])
        if not m:
            continue
        months[(int(m.group(1)), int(m.group(2)))] += 1
        areas[f[5]] += 1
    return months, areas


def test_case_jobs_match_brute_force(spark, sf):
    raw = read_table(spark, sf, "case_lines").select("line_no", "raw").collect()
    months, areas = _brute_force_cases(raw)
    got_months = {(r["year"], r["month"]): r["cases"] for r in case_plans.cases_by_month(spark, sf).collect()}
    got_areas = {r["area"]: r["cases"] for r in case_plans.cases_by_area(spark, sf).collect()}
    assert got_months == dict(months)
    assert got_areas == dict(areas)
    assert sum(got_months.values()) == sum(got_areas.values())


@pytest.mark.parametrize(
    "job, table",
    [
        (flight_plans.flight_lines_parse, "flight_lines"),
        (case_plans.case_lines_parse, "case_lines"),
    ],
)
def test_parse_jobs_keep_every_line_once(spark, odd, job, table):
    out = work_dir(spark, "parsed-lines")
    rows = job(spark, odd, out)
    quarantine = spark.read.parquet(f"{out}/outcome=quarantine")
    assert quarantine.filter("reason IS NULL OR line_id IS NULL").isEmpty()
    ids = rows.select("line_id").unionAll(quarantine.select("line_id"))
    body = read_table(spark, odd, table).filter("line_no <> 1").select("line_id")
    assert ids.exceptAll(body).isEmpty() and body.exceptAll(ids).isEmpty()
    before = rows.count()
    assert job(spark, odd, out).count() == before  # written again over the same folder


def test_transcoded_lines_round_trip(spark, odd):
    transcoded = case_plans.case_lines_transcode(spark, odd)
    for r in transcoded.filter(~F.col("text").contains("�")).limit(50).collect():
        assert r["text"].encode("euc_kr").decode("euc_kr") == r["text"]


def test_word_count_against_python(spark):
    # Made-up text with tabs, repeated blanks, blank lines and punctuation.
    text = ["apple  Apple\tapple,", "", "   ", "\tpear pear\x0cfig ", "a b"]
    lines = line_table(spark, {"w.txt": text})
    got = {r["word"]: r["occurrences"] for r in words.count_words(lines).collect()}
    want = collections.Counter(t for line in text for t in re.split(r"[ \t\n\r\f]+", line) if t)
    assert got == dict(want)
    assert got["a b"] == 1  # other Unicode spaces do not separate


def test_staff_load_rules(spark):
    # Made-up load lines: short lines, bad dates, long job, thousands comma, extra field.
    lines = line_table(spark, {"e.dat": [
        "11,Ilka,DRIVER,90,2021-03-08,1250,,4",
        "12,Bo,COOK,90",
        "13,Runa,COOK,90,2022-02-30,900,0,4",
        "14,Timo,LIGHTKEEPER,90,2020-05-01,900,,4",
        "15,Vera,COOK,90,2020-05-01,1,100,1400,4",
        "16,Nils,COOK,90,2019-11-30,905,,4,more",
        "17",
        "18,Oda,COOK,90,20200501,900,,4",
        "19,Per,COOK,,2018-01-02,900,,345",
    ]})
    rows = {r["line_id"]: r for r in staff_load.parse_staff_lines(lines).collect()}
    assert rows[1]["reason"] is None and str(rows[1]["sal"]) == "1250.00"
    assert rows[2]["reason"] is None and rows[2]["hiredate"] is None
    assert rows[3]["reason"] == "bad_hiredate"
    assert rows[4]["reason"] == "job_too_long"
    assert rows[5]["reason"] == "deptno_too_wide"  # the thousands comma shifts 1400 into deptno
    assert rows[6]["reason"] is None and rows[6]["deptno"] == 4
    assert rows[7]["reason"] is None and rows[7]["ename"] is None
    assert rows[8]["reason"] == "bad_hiredate"
    assert rows[9]["reason"] == "deptno_too_wide"
