"""The chain from files, and the calendar of missing runs, on small hand-made inputs."""

import datetime as dt
import os

import pytest

from trendmatch.plans.raw_files import match_from_raw_files, missing_runs

FEED = '''row_ord,feed_date,article_no,name,category,short_description,price,colors,url_path
0,2025-03-01,1,"LIT, ""grand"" ",Lits,"un lit
double",NA,,/a
1,2025-03-02,2,B,NA,une table,1,,/b
2,2025-03-09,3,C,Tables,later,1,,/c
'''


@pytest.fixture()
def replies(spark):
    at = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([(1, dt.date(2025, 3, 1), 0, 3, 1, "m", '{"1": "lit,Lit double", "2": "table", "3": "lit"}', at)],
                                 "reply_id long, feed_date date, batch_start long, batch_rows int, attempt int, model string, reply string, "
                                 "received_at timestamp_ntz")


def test_match_from_files(spark, scratch, replies):
    files, out = os.path.join(scratch, "files"), os.path.join(scratch, "out")
    bodies = {"2025-03-02": '[{"date": "2025-03-01", "lit": 5, "table": null}, {"date": "2025-03-02", "Lit": 7, "lit double": 9.0}]',
              "2025-03-03": '{"date": "2025-03-03", "keywords_interest": {"table": 3}}'}
    for day, body in bodies.items():
        os.makedirs(os.path.join(files, day))
        with open(os.path.join(files, day, "data.json"), "w") as fh:
            fh.write(body)
    with open(os.path.join(files, "catalog.csv"), "w") as fh:
        fh.write(FEED)

    def run(day):
        return sorted(map(tuple, match_from_raw_files(spark, os.path.join(files, "catalog.csv"), files, replies, day, out).collect()))

    with pytest.raises(FileNotFoundError):
        run("2025-03-04")
    assert not os.path.exists(out)
    name, keyword = 'LIT, "grand" ', "lit,lit double"
    expected = [(name, "Lits", keyword, "lit", 5, "2025-03-02"), (name, "Lits", keyword, "lit", 7, "2025-03-02"),
                (name, "Lits", keyword, "lit double", 9, "2025-03-02")]
    assert run("2025-3-2") == expected
    assert run("2025-03-03") == [("B", None, "table", "table", 3, "2025-03-03")]
    for kind in ("catalog", "trends/geo=FR", "combined/geo=FR"):
        assert sorted(os.listdir(os.path.join(out, kind))) == ["run_date=2025-03-02", "run_date=2025-03-03"]
    assert spark.read.parquet(os.path.join(out, "combined/geo=FR/run_date=2025-03-02")).count() == 3
    assert run("2025-03-02") == expected


def test_missing_runs(spark, scratch):
    def day(n):
        return dt.date(2025, 3, n)

    tables = {
        "markets": ([("FR", True), ("DE", True), ("BE", False)], "geo string, active boolean"),
        "catalog_snapshots": ([(day(1),), (day(1),), (day(4),)], "run_date date"),
        "trend_files": ([(n, day(d), geo, "p", body, dt.datetime(2025, 3, d)) for n, (d, geo, body) in enumerate([
            (1, "FR", '[{"date": "2025-03-01", "lit": 5}]'), (1, "DE", '[{"date": "2025-03-01", "lit": null}]'), (2, "FR", '[{"date": "2025-03-02", "lit": 5}]'),
            (4, "DE", "{"), (4, "BE", '[{"date": "2025-03-01", "lit": 5}]')])],
            "file_id long, run_date date, geo string, path string, body string, written_at timestamp_ntz")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    found = sorted((r.run_date.day, r.geo, r.has_snapshot, r.has_file, r.has_scores) for r in missing_runs(spark, scratch).collect())
    assert found == [(1, "DE", True, True, False), (2, "DE", False, False, False), (2, "FR", False, True, True),
                     (3, "DE", False, False, False), (3, "FR", False, False, False), (4, "DE", True, True, False), (4, "FR", True, False, False)]
