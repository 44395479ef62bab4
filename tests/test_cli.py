import datetime as dt
import os

import pytest

from panelspark import cli
from panelspark import schema as S
from panelspark.session import fresh_database, scratch_dir


def test_cli_runs_a_job(spark, tables_dir, capsys):
    assert cli.main(["list"]) == 0
    assert "top_countries_cases" in capsys.readouterr().out
    assert cli.main(["run", "top_countries_cases", tables_dir, "--show", "2"]) == 0


@pytest.mark.parametrize("merge", [[], ["--merge"]])
def test_cli_loads_csv_and_keeps_the_checks(spark, capsys, merge):
    folder = scratch_dir(spark, "cli-load")
    names = S.RAW_REPORT_SCHEMA.fieldNames()[1:]
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(names) + "\n")
        for day, cases in (("2021-01-01", "5"), ("2021-01-02", "-3"), ("2031-01-01", "1")):
            f.write(",".join({"date": day, "location_key": "AA", "new_confirmed": cases}.get(n, "") for n in names) + "\n")
    database = fresh_database(spark, "cli_load")
    table = f"{database}.reports"
    assert cli.main(["load", folder, table, "--as-of", "2024-01-01", *merge]) == 0
    assert "non_negative" in capsys.readouterr().out
    failed = spark.table(f"{table}__checks").where("not passed").collect()
    assert {(r.check_name, r.column_name, r.n_violations) for r in failed} == {
        ("non_negative", "new_confirmed", 1), ("date_range", "date", 1)}
    assert spark.table(table).count() == 3
