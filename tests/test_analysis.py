import pytest
from pyspark.sql import functions as F

from panelspark.operators import analysis as A

STORED = ("date string, country_name string, new_confirmed bigint, new_deceased bigint, "
          "new_recovered bigint, new_tested bigint, total_cases bigint, mortality_rate double, "
          "test_positivity_rate double")
# Made-up counts for the test; not real figures.
ROWS = [
    ("2021-01-01", "US", 1000, 10, 500, 5000, 1000, 10.0, 20.0),
    ("2021-01-02", "US", 1500, 15, 750, 6000, 2500, 12.0, 25.0),
    ("2021-01-01", "UK", 800, 8, 400, 4000, 800, 8.0, 20.0),
    ("2021-01-02", "UK", 1200, 12, 600, 5000, 2000, 10.0, 24.0),
]


@pytest.fixture()
def stored(spark):
    return spark.createDataFrame(ROWS, STORED)


def test_top_countries(stored):
    assert [tuple(r) for r in A.top_countries_cases(stored).collect()] == [
        ("US", 2500), ("UK", 2000)]
    assert [tuple(r) for r in A.top_countries_mortality(stored).collect()] == [
        ("US", 11.0), ("UK", 9.0)]
    assert [tuple(r) for r in A.top_countries_positivity(stored).collect()] == [
        ("US", 22.5), ("UK", 22.0)]


def test_daily_global(stored):
    out = [tuple(r)[1:] for r in A.daily_global(stored).collect()]
    assert out == [(1800, 18), (2700, 27)]


def test_ties_at_rank_ten_break_by_name_and_nulls_rank_last(spark):
    rows = [(f"C{i:02d}", 5.0) for i in range(12)] + [("Z", None), ("A", 9.0)]
    df = spark.createDataFrame(rows, "country_name string, mortality_rate double")
    got = [r.country_name for r in A.top_countries_mortality(df).collect()]
    assert got == ["A"] + [f"C{i:02d}" for i in range(9)]
    few = spark.createDataFrame([("Z", None), ("A", 1.0)], "country_name string, mortality_rate double")
    assert [r.country_name for r in A.top_countries_mortality(few).collect()] == ["A", "Z"]


def test_correlation_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, 2.0, 5.0, None), (2, None, 5.0, 1.0), (3, 6.0, 5.0, 2.0), (None, 8.0, 5.0, 3.0)],
        "new_confirmed long, mobility_a double, mobility_const double, other double")
    got = {r.column_name: r.correlation for r in A.mobility_correlation(df).collect()}
    assert list(got) == ["mobility_a", "mobility_const"]
    xs, ys = [1, 2, 3, 0], [2.0, 0.0, 6.0, 8.0]
    mx, my = sum(xs) / 4, sum(ys) / 4
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    r = cov / ((sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys)) ** 0.5)
    assert got["mobility_a"] == pytest.approx(r)
    assert got["mobility_const"] is None
    none = spark.createDataFrame([(1, 2.0)], "new_confirmed long, other double")
    assert A.mobility_correlation(none).count() == 0
    one = spark.createDataFrame([(1, 2.0)], "new_confirmed long, mobility_a double")
    assert A.mobility_correlation(one).first().correlation is None


def test_correlation_by_country_and_summary(spark):
    df = spark.createDataFrame(
        [("X", 1, 1.0, 2.0, 3.0), ("X", 2, 2.0, 2.0, 4.0), ("Y", 5, 1.0, None, None)],
        "country_name string, new_confirmed long, mobility_a double, mortality_rate double, "
        "test_positivity_rate double").withColumn("new_deceased", F.lit(1))
    got = {(r.country_name, r.column_name): (r.n_rows, r.correlation)
           for r in A.mobility_correlation_by_country(df).collect()}
    assert got[("X", "mobility_a")] == (2, pytest.approx(1.0))
    assert got[("Y", "mobility_a")] == (1, None)
    summary = {r.country_name: tuple(r)[1:] for r in A.country_summary(df).collect()}
    assert summary["X"] == (2, 3, 2, 2.0, 3.5)
    assert summary["Y"] == (1, 5, 1, None, None)


def test_constant_column_has_no_correlation(spark):
    from pyspark.sql import functions as F

    from panelspark.operators.analysis import pearson
    rows = spark.range(0, 149, 1, 3).select(F.lit(1.0).alias("x"), (F.col("id") * 0.1).alias("y"))
    assert rows.agg(pearson(F.col("x"), F.col("y"))).first()[0] is None
    assert rows.agg(pearson(F.col("y"), F.col("y"))).first()[0] == pytest.approx(1.0)
