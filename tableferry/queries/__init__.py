"""Ready-to-run jobs over the sample database of employees, trades, accounts and quote feeds.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per table. It
runs part of the library end to end in an isolated workspace and returns a DataFrame. Where the
result can be expressed in plain SQL, a reference query (in DuckDB's dialect) follows the function,
and the tests compare the two.
"""
