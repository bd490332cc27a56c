"""Jobs and queries, organized into one package per domain.

Functions follow one of three patterns:

* a *transformation* takes DataFrames and returns a DataFrame;
* a *job* takes a ``Draft`` as its first argument, writes tables and returns counts; run it with ``Warehouse.apply``;
* a *query* takes ``(spark, data_dir)``, reads the input tables in that directory and returns its result.
  Queries that write data use a new warehouse in the shared work directory and never modify their input.
"""
