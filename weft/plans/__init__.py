"""Complete jobs over named tables.

Each job is a function ``(spark, base_dir, ...)`` that reads the tables it
needs from ``base_dir`` (``<base_dir>/<table>.parquet``) and returns the
result DataFrame. Jobs that also write files take an ``output`` path; when it
is omitted they only return the plan. SQL constants next to a job state the
same result in plain SQL over tables registered under their names; the tests
compare the two.
"""
