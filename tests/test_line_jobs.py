"""Jobs over line files on small files made up for these tests, and folders of text
files in place of tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cairn.plans import cases, flight_forecast, flights, lineitems, text_files, words
from cairn.session import read_table
from cairn.sources.lines import read_line_files
from tests.compare import rows_of_spark
from tests.helpers import binary_line_table, line_table


def test_forecast_beats_the_mean_on_the_last_year(spark, sf, tmp_path):
    scored = flight_forecast.flight_arrival_forecast(spark, sf, f"file://{tmp_path}/model")
    known = flight_forecast.departed_flights(read_table(spark, sf, "flight_lines"))
    last = known.agg(F.max("year")).first()[0]
    mean = known.where(F.col("year") < last).agg(F.avg("arr_delay")).first()[0]
    error, of_mean = flight_forecast.forecast_error(scored, mean)
    assert error <= 0.6 * of_mean
    assert scored.where("predicted IS NULL").count() == 0
    assert scored.count() == known.where(F.col("year") == last).count() > 100
    assert isinstance(PipelineModel.load(f"file://{tmp_path}/model"), PipelineModel)


def _flight(year, dep, arr, later="9"):
    fields = ["0"] * 29
    fields[0], fields[1], fields[8], fields[14], fields[15], fields[18] = str(year), "1", "AA", str(arr), str(dep), "NA"
    for i in (6, 11, 13, 19, *range(21, 29)):  # only known after take-off
        fields[i] = later
    return ",".join(fields)


def test_forecast_ignores_what_is_known_only_after_take_off(spark):
    learnt = line_table(spark, {"a": ["head", *[_flight(2001, d, d + 1) for d in range(30)], _flight(2001, 5, "NA"), "short,line"]})
    model = flight_forecast.learn_arrival_delay(flight_forecast.departed_flights(learnt))
    new = line_table(spark, {"b": ["head", _flight(2002, 7, 0), _flight(2002, 7, 99, later="x")]})
    one, other = model.transform(flight_forecast.departed_flights(new)).collect()
    assert one.predicted == other.predicted == pytest.approx(8, abs=1)


def test_forecast_without_an_earlier_year(spark, tmp_path):
    one_year = line_table(spark, {"a": ["head", _flight(2001, 1, 2)]})
    one_year.write.parquet(f"{tmp_path}/flight_lines.parquet")
    assert flight_forecast.flight_arrival_forecast(spark, str(tmp_path)).count() == 0


def _case(day, area):
    return ",".join(["1", day, *"abc", area, *"defghijk"]).encode("euc-kr")


def test_daily_trend_counts_quiet_days(spark, tmp_path):
    lines = [b"head", *[_case("2021-03-01", "A")] * 7, _case("2021-3-3", "A"), _case("2021-03-10", "B"), _case("2021-02-30", "A"), _case("2021-3-7\r", "A"), _case("2021.3.1", "C"), b"short"]
    binary_line_table(spark, {"f": lines}).write.parquet(f"{tmp_path}/case_lines.parquet")
    rows = {(r.area, r.day.day): (r.new_cases, r.total_cases, round(r.week_avg, 3)) for r in cases.cases_daily_trend(spark, str(tmp_path)).collect()}
    assert len(rows) == 20  # two areas, ten days
    assert [rows["A", d] for d in (1, 2, 3, 7, 8, 10)] == [(7, 7, 1), (0, 7, 1), (1, 8, 1.143), (0, 8, 1.143), (0, 8, 0.143), (0, 8, 0)]
    assert rows["B", 9] == (0, 0, 0) and rows["B", 10] == (1, 1, 0.143)
    month = cases.cases_by_month(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in month if r.month == 3] == [(2021, 3, 9)]  # a date with a carriage return is none


def test_daily_trend_without_cases(spark, tmp_path):
    binary_line_table(spark, {"f": [b"head", b"short"]}).write.parquet(f"{tmp_path}/case_lines.parquet")
    assert cases.cases_daily_trend(spark, str(tmp_path)).count() == 0


LINES = ["apple apple", "pineapples", "", "Apple", "  é appleapple\t", None]


@pytest.mark.parametrize(
    "options,want",
    [
        ({}, [("fig apple", 1), ("pinefigs", 1), ("", 0), ("Apple", 0), ("  é figapple\t", 1), (None, 0)]),
        ({"every": True}, [("fig fig", 2), ("pinefigs", 1), ("", 0), ("Apple", 0), ("  é figfig\t", 2), (None, 0)]),
        ({"first_line": 2, "last_line": 4}, [("apple apple", 0), ("pinefigs", 1), ("", 0), ("Apple", 0), ("  é appleapple\t", 0), (None, 0)]),
    ],
)
def test_substitute_first_or_every_match(spark, options, want):
    changed = text_files.substitute(line_table(spark, {"f": LINES}), "apple", "fig", **options)
    assert [(r.text, r.replaced) for r in changed.orderBy("line_no").collect()] == want


def test_substitute_takes_both_texts_literally(spark):
    lines = line_table(spark, {"f": ["a.b$1.b", "aaa"]})
    assert [r.text for r in text_files.substitute(lines, ".b", "\\$1", every=True).orderBy("line_no").collect()] == ["a\\$1$1\\$1", "aaa"]
    assert [tuple(r)[3:] for r in text_files.substitute(lines, "aa", "a", every=True).orderBy("line_no").collect()] == [("a.b$1.b", 0), ("aa", 1)]
    with pytest.raises(ValueError):
        text_files.substitute(lines, "", "x")


@pytest.fixture
def small_blocks(spark):
    """Have files read in blocks of a hundred bytes or so."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_line_numbers_of_files_read_in_many_blocks(spark, tmp_path, small_blocks):
    files = {"a.txt": [f"a{i}" + "x" * (i % 40) for i in range(300)], "b.txt": ["", "b", "", ""], "c.txt": [], "d.txt": ["z" * 1000, "d"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    rows = read_line_files(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [(r.file_name, r.line_no, r.line) for r in rows] == [(n, i, line) for n, lines in files.items() for i, line in enumerate(lines, 1)]
    assert [r.line_id for r in rows] == list(range(1, len(rows) + 1))


def test_substitute_in_a_folder_keeps_the_order_of_lines(spark, tmp_path):
    os.mkdir(tmp_path / "in")
    for name in "ab":
        (tmp_path / "in" / f"{name}.txt").write_text("".join(f"{name} apple {i}\n" for i in range(500)))
    text_files.substitute_in_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out", "apple", "fig", last_line=499)
    for name in "ab":
        parts = sorted((tmp_path / "out" / f"file_name={name}.txt").glob("part-*"))
        lines = "".join(part.read_text() for part in parts).splitlines()
        assert lines == [f"{name} fig {i}" for i in range(499)] + [f"{name} apple 499"]


@pytest.mark.parametrize("job,table", [(flights.flight_departure_delays, "flight_lines"), (words.word_count, "word_lines")])
def test_jobs_read_folders_of_text_files_like_tables(spark, data_root, tmp_path, job, table):
    lines = read_table(spark, f"{data_root}/sf0.001", table).select("file_name", "line_no", F.col("line").alias("text"))
    text_files.write_text_files(lines.coalesce(1), f"{tmp_path}/parts")
    os.mkdir(tmp_path / table)
    for folder in (tmp_path / "parts").glob("file_name=*"):
        content = "".join(part.read_text() for part in sorted(folder.glob("part-*")))
        (tmp_path / table / folder.name.removeprefix("file_name=")).write_text(content)
    assert rows_of_spark(job(spark, str(tmp_path))) == rows_of_spark(job(spark, f"{data_root}/sf0.001"))


def test_number_bounds_of_wide_columns(spark, tmp_path):
    rows = [(1, 1, 1e24), (1, 2, 1e25), (1, 3, 9e37), (1, 4, 1e38), (1, 5, 0.4), (1, 6, -1e300), (1, 7, float("nan")), (1, 8, None)]
    spark.createDataFrame(rows, "l_orderkey long, l_linenumber int, v double").write.parquet(f"{tmp_path}/lineitem.parquet")
    too_large = lambda p, s: sorted(r.l_linenumber for r in lineitems.lineitem_check_number_bounds(spark, str(tmp_path), {"v": (p, s)}).collect())
    assert too_large(25, 0) == [2, 3, 4, 6, 7]
    assert too_large(38, 0) == [4, 6, 7]
    assert too_large(38, 10) == [3, 4, 6, 7]
    assert too_large(38, 38) == [1, 2, 3, 4, 6, 7]
