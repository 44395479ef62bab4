import datetime as dt
import gzip
import os

import pytest

from panelspark import schema as S
from panelspark.session import fresh_database, scratch_dir
from panelspark.sources.files import list_csv, read_csv, read_parquet, write_parquet_dated
from panelspark.sources.tables import create_table_if_absent, overwrite_table

HEADER = ",".join(S.RAW_REPORT_SCHEMA.fieldNames())
LINE = "1,2021-01-01,US_01_0000001, Bérénie,1000,10,,5000,,,1.0,,,,,-3.0"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_binds_by_header_name(spark):
    folder = os.path.join(scratch_dir(spark, "csv-test"), "in")
    names = S.RAW_REPORT_SCHEMA.fieldNames()
    values = LINE.split(",")
    _write(folder, "a.csv", HEADER + "\n" + LINE + "\n")
    order = list(reversed(range(len(names))))
    _write(folder, "b.csv", ",".join(names[i] for i in order) + "\n"
           + ",".join(values[i] for i in order).replace("1,", "2,", 0) + "\n")
    rows = read_csv(spark, folder).collect()
    assert len(rows) == 2
    assert rows[0] == rows[1]
    r = rows[0]
    assert (r.line_no, r.date, r.country_name, r.new_confirmed, r.new_recovered,
            r.mobility_residential) == (1, "2021-01-01", " Bérénie", 1000, None, -3.0)
    assert read_csv(spark, folder).columns == names


def test_csv_header_mismatch_fails(spark):
    folder = os.path.join(scratch_dir(spark, "csv-test"), "bad")
    _write(folder, "a.csv", HEADER.replace("country_name", "country") + "\n" + LINE + "\n")
    with pytest.raises(ValueError):
        read_csv(spark, folder)


def test_dated_sink_rerun_replaces_only_its_day(spark):
    base = scratch_dir(spark, "dated-test")
    df = spark.createDataFrame([(1,), (2,)], "n long")
    day, other = dt.date(2024, 8, 13), dt.date(2024, 8, 12)
    write_parquet_dated(df, base, "reports", other)
    path = write_parquet_dated(df, base, "reports", day)
    assert path.endswith("reports_20240813")
    write_parquet_dated(df, base, "reports", day)
    assert read_parquet(spark, path).count() == 2
    assert read_parquet(spark, os.path.join(base, "reports_20240812")).count() == 2


def test_inferred_csv_keeps_column_order(spark):
    from panelspark.sources.files import read_csv_inferred
    folder = os.path.join(scratch_dir(spark, "csv-test"), "inferred")
    _write(folder, "a.csv", "date,location_key,new_confirmed,new_deceased,new_recovered,new_tested\n"
                            "2021-01-01,US,1000,10,500,5000\n2021-01-02,US,1500,15,750,6000\n")
    df = read_csv_inferred(spark, folder)
    assert df.columns == ["date", "location_key", "new_confirmed", "new_deceased",
                          "new_recovered", "new_tested"]
    assert df.count() == 2
    assert dict(df.dtypes)["new_confirmed"] in ("int", "bigint")


def test_all_empty_column_reads_null_and_cleans_to_zero(spark):
    from panelspark.operators.transform import clean_transform
    folder = os.path.join(scratch_dir(spark, "csv-test"), "empty-column")
    lines = [LINE.replace(",1000,", ",,"), LINE.replace(",1000,", ",,").replace("1,2021", "2,2021")]
    _write(folder, "a.csv", HEADER + "\n" + "\n".join(lines) + "\n")
    df = read_csv(spark, folder)
    assert [r.new_confirmed for r in df.collect()] == [None, None]
    out = clean_transform(df).collect()
    assert [r.new_confirmed for r in out] == [0] and out[0].total_cases == 0


def test_compressed_and_plain_files_read_alike(spark):
    folder = os.path.join(scratch_dir(spark, "csv-test"), "compressed")
    _write(folder, "a.csv", HEADER + "\n" + LINE + "\n")
    with gzip.open(os.path.join(folder, "b.csv.gz"), "wt", encoding="utf-8") as f:
        f.write(HEADER + "\n" + LINE + "\n")
    rows = read_csv(spark, folder).collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_optional_columns_may_be_missing(spark):
    folder = os.path.join(scratch_dir(spark, "csv-test"), "optional")
    _write(folder, "a.csv", HEADER + "\n" + LINE + "\n")
    _write(folder, "b.csv", HEADER.split(",", 1)[1] + "\n" + LINE.split(",", 1)[1] + "\n")
    rows = read_csv(spark, folder, optional=[S.LINE_NO]).collect()
    assert {r.line_no for r in rows} == {1, None}
    assert len({tuple(r)[1:] for r in rows}) == 1
    with pytest.raises(ValueError):
        read_csv(spark, folder)


def test_a_folder_read_per_file_names_its_files(spark):
    folder = os.path.join(scratch_dir(spark, "csv-test"), "per file")
    _write(os.path.join(folder, "feed 1+%"), "a.csv", HEADER + "\n" + LINE + "\n" + LINE + "\n")
    _write(os.path.join(folder, "feed2"), "b.csv", HEADER.split(",", 1)[1] + "\n" + LINE.split(",", 1)[1] + "\n")
    _write(folder, "empty.csv", "")
    _write(folder, "notes.txt", "not a report")
    rows = read_csv(spark, folder, optional=[S.LINE_NO], per_file=True).collect()
    listed = {row.file_name: row.file_time for row in list_csv(spark, folder).collect()}
    assert len(rows) == 3 and len(listed) == 2
    assert {(row.file_name, row.file_time) for row in rows} == set(listed.items())
    only = [row.path for row in list_csv(spark, folder).where("file_name = 'feed2/b.csv'").collect()]
    assert read_csv(spark, folder, optional=[S.LINE_NO], per_file=True, files=only).count() == 1
    assert read_csv(spark, folder, per_file=True, files=[]).count() == 0


def test_tables_are_stored_densely(spark):
    name = f"`{fresh_database(spark, 'files_test')}`.`numbers`"
    create_table_if_absent(spark, name, spark.range(1).schema)
    spark.range(10).write.insertInto(name)
    assert any(file.endswith(".zstd.parquet") for file in spark.table(name).inputFiles())
    overwrite_table(spark.range(10), name)
    assert all(file.endswith(".zstd.parquet") for file in spark.table(name).inputFiles())
