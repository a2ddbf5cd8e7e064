"""Token rules of categorical and mixed feature extraction, on hand-made lines."""

import datetime as dt

from ctrforge.operators import parsing as P


def _parsed(spark, bodies):
    # Log lines made up for the test: label 1, a valid time, then the body.
    rows = [(i, dt.date(2024, 3, 1), f"1\t2024-03-01_10:00:00\t{b}") for i, b in enumerate(bodies)]
    return P.parse_impressions(spark.createDataFrame(rows, "log_id long, dt date, line string"))


def test_categorical_token_cases(spark):
    cases = {
        "os&ios:1": ["os=ios"], "os&ios:0": ["os=ios"], "uctr&7d:0.05": [],
        "os&:1": ["os=AIOOBE"], "os&&x:1": ["os="], "os&a&b:1": ["os=a"], "os&10:30:1": ["os=10"],
        "os&ios$nets&4g:1": [], "OS&ios:1": [], "os&ios": ["os=ios"], "os&ios:": ["os=ios"], "uid&7": [],
        "": [], "os&ios:1\t\tnets&wifi:1": ["os=ios", "nets=wifi"], "os&ios:1\t\t\t": ["os=ios"],
        "nets:1": ["nets=AIOOBE"], "os&ios:1\tos&android:1": ["os=ios", "os=android"],
    }
    out = P.extract_categorical(_parsed(spark, list(cases)).where("error IS NULL"))
    got = {r["log_id"]: r["features"] for r in out.collect()}
    for i, expected in enumerate(cases.values()):
        assert got[i] == expected, list(cases)[i]


def test_unparsable_tokens_drop_the_row(spark):
    out = P.extract_categorical(_parsed(spark, ["os&ios:1\t:", "&:1\tos&ios:1", "::", "os&ios:1"]))
    assert [r["log_id"] for r in out.collect()] == [3]


def test_mixed_token_cases(spark):
    allowed = ("os", "nets", "uctr")
    bodies = ["uctr&7d:0.05\tos&ios:1", "uctr:0.05", "os&ios", "uid&7", "", "os&ios:1\t\tnets&wifi:1",
              "uctr&7d:abc", "uctr&7d:4.5E-3\tuctr&30d:0.1", "os&ios:1\t:"]
    out = P.extract_mixed(_parsed(spark, bodies), allowed)
    got = {r["log_id"]: r for r in out.collect()}
    assert [(f["feature"], f["value"]) for f in got[0]["features"]] == [("uctr", 0.05), ("os=ios", 1.0)]
    assert [(f["feature"], f["value"]) for f in got[1]["features"]] == [("uctr=AIOOBE", 1.0)]
    for i in (2, 3, 4, 5):
        assert got[i]["error"] == "missing_number" and got[i]["features"] is None
    assert got[6]["error"] == "bad_number"
    assert [(f["feature"], f["value"]) for f in got[7]["features"]] == [("uctr", 0.0045), ("uctr", 0.1)]
    assert got[8]["error"] == "bad_token"


def test_parse_errors_and_strict_times(spark):
    # Made-up lines covering each parse outcome.
    lines = ["1\t2024-03-01_10:00:00\tos&ios:1", "0\tbad\tos&ios:1", "2\t2024-03-01_10:00:00\tx:1",
             " 0\t2024-03-01_10:00:00\tx:1", "1\t2024-03-01_10:00:00", "1\t2024-03-32_10:00:00\t",
             "1\t2024-3-01_10:00:00\t", "0\t2024-03-01_25:00:00\t", "1\t2024-02-29_23:59:59\t"]
    rows = [(i, dt.date(2024, 3, 1), l) for i, l in enumerate(lines)]
    out = {r["log_id"]: r for r in P.parse_impressions(spark.createDataFrame(rows, "log_id long, dt date, line string")).collect()}
    assert out[0]["ts"] == dt.datetime(2024, 3, 1, 10, 0, 0) and out[0]["label"] == 1
    assert out[1]["error"] is None and out[1]["ts"] is None
    assert out[2]["error"] == "bad_label" and out[3]["error"] == "bad_label"
    assert out[4]["error"] == "short_line"
    assert out[5]["ts"] is None and out[6]["ts"] is None and out[7]["ts"] is None
    assert out[8]["ts"] == dt.datetime(2024, 2, 29, 23, 59, 59) and out[8]["body"] == ""
