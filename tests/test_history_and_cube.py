"""Jobs that look back or add up: against reference SQL, and loaded drop by drop."""

import pytest
from pyspark.sql import functions as F

from emporium.plans import cities, cube, history, restatements
from emporium.sources.lake import Lake
from emporium.sources.raw import RawTables
from emporium.testing import compare_with_sql, duckdb_over

CASES = [
    (history.dimension_history_job, history.DIMENSION_HISTORY_SQL),
    (restatements.revenue_restatements_job, restatements.REVENUE_RESTATEMENTS_SQL),
    (cube.sales_cube_job, cube.SALES_CUBE_SQL),
    (cities.city_names_job, cities.CITY_NAMES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, sample, job, sql):
    folder, con = sample
    same, message = compare_with_sql(job(spark, folder), con, sql)
    assert same, message


def test_history_is_the_same_drop_by_drop(spark, data_dir, scratch):
    raw = RawTables(spark, f"{data_dir}/sf0.01")
    steps, whole = Lake(spark, f"{scratch}/steps"), Lake(spark, f"{scratch}/whole")
    for name, entity in history.DIMENSIONS.items():
        bronze = raw.entity(entity)
        for until in ("2017-03-01", "2017-09-01", "2018-05-01", "9999"):
            history.update_history(steps, name, bronze.where(F.col("run_date") <= until))
        history.update_history(whole, name, bronze)
        a, b = steps.table("history", name).read(), whole.table("history", name).read()
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        assert history.update_history(whole, name, bronze) == 0 and whole.table("history", name).version().number == 1


def test_changes_add_up_to_the_revenue_of_the_fact(spark, data_dir):
    from emporium.plans.gold import Gold

    root = f"{data_dir}/sf0.01"
    changes = restatements.revenue_restatements_job(spark, root).agg(F.sum("revenue_change")).first()[0]
    assert changes == Gold.from_raw(spark, root).fact_sales.where("date_key is not null").agg(F.sum("total_amount")).first()[0]


def test_letters_that_are_no_accents_stay_apart(spark):
    # Made-up spellings.
    spellings = ["São  Paulo ", "SAO PAULO", "sao paulo", "Straße", "Strasse", "Øst", "Ost", "Sao Paolo", None]
    rows = cities.city_names(spark.createDataFrame([("SP", s) for s in spellings], "state string, spelling string")).collect()
    names = {r["spelling"]: r["standard_name"] for r in rows}
    assert names["São  Paulo "] == names["SAO PAULO"] == "sao paulo" and names["Sao Paolo"] == "sao paolo"
    assert names["Straße"] == "straße" and names["Strasse"] == "strasse" and names["Øst"] == "øst" and names[None] is None
