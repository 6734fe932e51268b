"""Built-in jobs. Each takes a SparkSession and locations, and returns a DataFrame.

A location is a folder of Parquet tables or a ``jdbc:`` URL.

- ``source`` holds the transactional tables.
- ``mart`` holds an existing mart, which jobs treat as read-only. Defaults to ``source``.
- ``target`` is the output location. Defaults to a temporary folder under
  ``spark.checkpoint.dir`` that is deleted when the application exits.

For recurring incremental loads into the same mart, use `almoner.plans.Coordinator`.
"""
