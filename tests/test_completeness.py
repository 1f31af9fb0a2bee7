import datetime as dt

from tarmac.operators.quality import completeness_by_system


def test_received_late_and_missing_weeks(spark):
    headers = [("a", "S", 20260104), ("b", "S", 20260104), ("c", "S", 20260118), ("d", "T", 20260111), ("e", "T", 20260231)]
    arrivals = [("a", dt.datetime(2026, 1, 9)), ("b", dt.datetime(2026, 1, 6, 23, 59)), ("c", dt.datetime(2026, 1, 21)),
                ("d", dt.datetime(2026, 1, 12)), ("e", dt.datetime(2026, 1, 12))]
    found = completeness_by_system(
        spark.createDataFrame(headers, "source string, reporting_system string, period_end int"),
        spark.createDataFrame(arrivals, "source string, modified_at timestamp"))
    weeks = [dt.date(2025, 12, 29), dt.date(2026, 1, 5), dt.date(2026, 1, 12)]
    assert sorted(r[:6] for r in found.collect()) == [
        ("S", weeks[0], 1, 1, 0, 0), ("S", weeks[1], 1, 0, 0, 1), ("S", weeks[2], 1, 1, 1, 0),
        ("T", weeks[0], 1, 0, 0, 1), ("T", weeks[1], 1, 1, 0, 0), ("T", weeks[2], 1, 0, 0, 1)]
    assert completeness_by_system(
        spark.createDataFrame([], "source string, reporting_system string, period_end int"),
        spark.createDataFrame(arrivals, "source string, modified_at timestamp")).count() == 0
