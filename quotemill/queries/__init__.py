"""Built-in queries: functions that take ``(spark, data_dir)`` and read a directory of tables.

Queries never modify their input. Any writes go to the warehouse configured by
``spark.quotemill.warehouse``, or to a per-query temporary warehouse if that is unset.

Each module has a ``_sql`` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
