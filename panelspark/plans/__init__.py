"""Jobs over a folder of report tables.

Each public function here takes ``(spark, tables_dir)``: it reads the tables it
needs from ``tables_dir`` (``<name>.parquet``) and returns the job's result as a
lazy DataFrame.  SQL constants beside them state the same results in DuckDB
SQL over views named like the tables, and serve as test oracles.
"""
