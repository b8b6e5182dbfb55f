"""The duplicate audit on rows made up for the test."""

import datetime as dt

from emporium.plans.quality import duplicate_profile

SCHEMA = "product_category_name string, product_category_name_english string, run_date string, ingested_at timestamp, source_file string"


def test_duplicates_are_counted_exactly_without_grouping_whole_rows(spark):
    first, later = dt.datetime(2018, 1, 1, 0, 0, 0, 1), dt.datetime(2018, 1, 1, 0, 0, 0, 2)  # a microsecond apart
    rows = [
        ("a", None, "d", first, "f"),
        ("a", None, "d", first, "f"),
        ("a", None, "d", later, "f"),
        ("a", "", "d", first, "f"),
        (None, "a", "d", first, "f"),
        (None, 'a","b', "d", first, "f"),
        ("A", 'a"', "d", first, "f"),
    ]
    found = duplicate_profile("category_names", spark.createDataFrame(rows, SCHEMA))
    assert tuple(found.first()) == ("category_names", 7, 6, 5, 3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "struct(" in line]
