"""Built-in queries. Each takes a SparkSession and a data folder (see `sources.tables`) and returns a DataFrame.

A query that runs a job writes the job's outputs to a scratch folder and reads them back. To keep the
outputs, run the job from `tickwright.jobs` or `tickwright.streaming` with your own output folder.
Timestamps are returned as epoch microseconds.

If a query can be expressed in SQL, `sql/<query>.sql` holds its DuckDB reference query; see `expected`.
"""
