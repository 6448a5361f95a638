"""Batch jobs. Each takes a Spark session and an input location, and returns a DataFrame.

Jobs that write tables also take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. If a job has a `.sql` file of the same name alongside it, that file is an
independent reference implementation in DuckDB SQL, and the tests compare the two results.
"""
