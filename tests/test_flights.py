"""Flight jobs on hand-written lines and the laws that tie the jobs together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cairn.plans import flights
from cairn.session import read_table, work_dir
from cairn.sources import flights as fl
from tests.helpers import line_table

HEADER = ",".join(f"h{i}" for i in range(29))


def flight(year, month, arr, dep, distance="100", extra=""):
    fields = [str(year), str(month)] + ["x"] * 6 + ["Q7"] + ["x"] * 5 + [arr, dep, "AAA", "BBB", distance]
    fields += ["0"] * 10
    return ",".join(fields) + extra


def test_parse_rules(spark):
    # Made-up flight lines covering every validity rule.
    lines = line_table(spark, {
        "y2012.csv": [
            HEADER,
            flight(2012, 1, "5", "-3"),
            flight(2012, 1, "NA", "NA", "NA"),
            flight(2012, 2, "0", "7", extra=",,"),
            flight(2012, 2, "1O", "2"),
            flight(2012, 2, " 7", "2"),
            flight(2012, 2, "12.5", "2"),
            flight(2012, 2, "-", "2"),
            "2012,3,short,line",
            "",
            flight(2012, 12, "99999999999", "1"),
        ],
        "y2013.csv": [HEADER, flight(2012, 12, "3", "4")],
    })
    parsed = fl.parse_flight_lines(lines).orderBy("line_id").collect()
    assert len(parsed) == 11  # every non-header line, valid or not
    reasons = {r["line_id"]: r["reason"] for r in parsed}
    assert reasons[2] is None and reasons[3] is None and reasons[4] is None
    assert reasons[5] == reasons[6] == reasons[7] == reasons[8] == "bad_arr_delay"
    assert reasons[9] == reasons[10] == "too_few_fields"
    assert reasons[11] == "bad_arr_delay"
    valid = {r["line_id"]: r for r in parsed if r["reason"] is None}
    assert valid[3]["arr_delay"] is None and valid[3]["distance"] is None
    assert valid[13]["year"] == 2012 and valid[13]["month"] == 12  # year from the field, not the file


def test_monthly_counts_and_text_output(spark, tmp_path):
    lines = line_table(spark, {"a.csv": [HEADER, flight(2012, 1, "5", "3"), flight(2012, 1, "5", "3"),
                                         flight(2012, 10, "0", "1"), flight(2012, 2, "1", "0")]})
    out = str(tmp_path / "dep")
    got = flights.run_delay_count_job(spark, "departure", lines, out)
    assert sorted(tuple(r) for r in got.collect()) == [(2012, 1, 2), (2012, 10, 1)]
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text == ["2012,1\t2", "2012,10\t1"]


def test_unknown_work_type_fails_before_reading(spark, tmp_path):
    never_read = spark.range(1).select(F.raise_error(F.lit("input was read")).alias("line"))
    with pytest.raises(ValueError):
        flights.run_delay_count_job(spark, "sideways", never_read, str(tmp_path / "x"))
    with pytest.raises(ValueError):
        flights.run_delay_count_job(spark, None, never_read, str(tmp_path / "x"))
    assert flights.main(["sideways", "in", "out"]) == 1


def test_laws(spark, sf):
    lines = read_table(spark, sf, "flight_lines")
    valid = fl.valid_flights(lines)
    n_valid = valid.count()
    counters = {r["direction"]: r for r in flights.flight_status_counters(spark, sf).collect()}
    for direction in ("departure", "arrival"):
        r = counters[direction]
        assert r["delayed"] + r["on_time"] + r["early"] + r["missing"] == n_valid
    dep = flights.flight_departure_delays(spark, sf)
    arr = flights.flight_arrival_delays(spark, sf)
    assert dep.agg(F.sum("delayed")).first()[0] == counters["departure"]["delayed"]
    both = flights.flight_delays_both(spark, sf, work_dir(spark, "both-test"))
    for kind, single in (("departure", dep), ("arrival", arr)):
        part = both.filter(F.col("kind") == kind).drop("kind")
        assert part.exceptAll(single).isEmpty() and single.exceptAll(part).isEmpty()
    parsed = fl.parse_flight_lines(lines)
    body = lines.filter(F.col("line_no") != 1).count()
    assert parsed.count() == body  # valid and quarantined lines hold every body line once
