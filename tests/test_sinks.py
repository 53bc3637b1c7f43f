"""Sinks and loads: delimited files, Parquet and JDBC tables (embedded in-process Derby)."""

from pyspark.sql import functions as F

from clickweave.plans.employment import load_and_rank
from clickweave.sources.sinks import TableSink, extract_table, read_key_ranges
from clickweave.sources.text import read_delimited, read_libsvm, write_lines


def test_delimited_load_trims_and_casts(spark, tmp_path):
    path = tmp_path / "emp.csv"
    # Made-up employment lines for the test, with blanks and a non-numeric count.
    path.write_text("North, shop ,12 ,retail,3\nSouth,mill,x,steel,1\nEast,farm,40,food, 2\n")
    rows = read_delimited(spark, str(path), "province string, company string, employ int, industry string, "
                                            "unemployment int").orderBy("province").collect()
    assert [(r.province, r.company, r.employ, r.unemployment) for r in rows] == [
        ("East", "farm", 40, 2), ("North", "shop", 12, 3), ("South", "mill", None, 1)]


def test_employment_rank_through_jdbc(spark, tmp_path):
    path = tmp_path / "emp.csv"
    # Made-up employment lines for the test.
    path.write_text("North,shop,12,retail,3\nSouth,mill,7,steel,1\nEast,farm,40,food,2\n")
    url = f"jdbc:derby:{tmp_path / 'db'};create=true"
    sink = TableSink(spark, url, "jdbc", {"driver": "org.apache.derby.jdbc.EmbeddedDriver",
                                          "createTableColumnTypes": "province VARCHAR(64), company VARCHAR(64), "
                                                                    "industry VARCHAR(64)"})
    ranked = load_and_rank(spark, str(path), sink)
    assert [r.employ for r in ranked.collect()] == [40, 12, 7]
    again = load_and_rank(spark, str(path), sink)
    assert again.count() == 3


def test_unreadable_employment_lines_are_kept_apart(spark, tmp_path):
    # Made-up employment lines for the test: too few and too many fields, an unreadable count, an empty line and a repeated one.
    bad = ["South,mill,7", "South,mill, old,7,steel,1", "South,mill,n/a,steel,1", ""]
    (tmp_path / "emp.csv").write_text("\n".join(["North, shop ,12 ,retail,3", *bad, "North, shop ,12 ,retail,3", "East,farm,40,food,2"]) + "\n")
    ranked = load_and_rank(spark, str(tmp_path / "emp.csv"), TableSink(spark, str(tmp_path / "db")), rejects=str(tmp_path / "rejects"))
    assert [tuple(r) for r in ranked.collect()] == [("East", "farm", 40, "food", 2), *[("North", "shop", 12, "retail", 3)] * 2]
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "rejects")).collect()) == sorted(bad)


def test_parquet_sink_appends_and_lines_round_trip(spark, tmp_path):
    sink = TableSink(spark, str(tmp_path / "out"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "task_id long, v string")
    sink.append("t", df)
    sink.append("t", df)
    assert sink.read("t").count() == 4
    write_lines(df, str(tmp_path / "lines"), "|")
    got = sorted(r.value for r in spark.read.text(str(tmp_path / "lines")).collect())
    assert got == ["1|a", "2|b"]
    assert sink.read("t").where(F.col("task_id") == 1).count() == 2


def derby(spark, path):
    return TableSink(spark, f"jdbc:derby:{path};create=true", "jdbc", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def test_extract_keeps_every_row_whatever_the_bounds(spark, tmp_path):
    rows = [(i, name, age) for i, name, age in zip([-5, 0, 7, 999, 1000, 50_000], [" Ann ", None, "", "Żoë", "a\nb", "x,'y"], [1, None, 3, 4, 5, 6])]
    database = derby(spark, tmp_path / "db")
    database.overwrite("people", spark.createDataFrame(rows, "id long, name string, age int"))
    for bounds in ({}, {"lower": 5, "upper": 8, "parts": 3}, {"parts": 1}):
        assert sorted(tuple(r) for r in read_key_ranges(database, "people", "id", **bounds).collect()) == rows
        copy = extract_table(database, "people", "id", str(tmp_path / "lines"), "people_copy", **bounds)
        assert sorted(tuple(r) for r in copy.collect()) == rows
    assert spark.read.text(str(tmp_path / "lines")).count() == len(rows)


def test_lists_go_to_a_database_as_text(spark, tmp_path):
    database = derby(spark, tmp_path / "db")
    database.append("t", spark.createDataFrame([(1, [3, 4]), (2, []), (3, None)], "id int, ids array<long>"))
    assert sorted(tuple(r) for r in database.read("t").collect()) == [(1, "3,4"), (2, ""), (3, None)]


def test_libsvm_vectors_have_one_width(spark, tmp_path):
    (tmp_path / "v.txt").write_text("1 1:0.5 3:-2\n0 2:1\n0 2:1\n3\n")
    got = sorted(tuple(r) for r in read_libsvm(spark, str(tmp_path / "v.txt"), 5).collect())
    assert got == [(0.0, [0.0, 1.0, 0.0, 0.0, 0.0])] * 2 + [(1.0, [0.5, 0.0, -2.0, 0.0, 0.0]), (3.0, [0.0] * 5)]
