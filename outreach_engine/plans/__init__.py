"""Jobs: read the tables of one folder, run operators, write results.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
change a table write its next state to a new folder below the session's
``spark.checkpoint.dir`` and return what they wrote.
"""
