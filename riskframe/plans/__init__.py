"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that persist artifacts, such as a model or quarantined records, write to a new directory in
the shared workspace. Use ``riskframe.jobs`` and ``riskframe.streaming`` to choose the paths yourself.
The ``*_sql`` modules define equivalent queries in DuckDB SQL, which the tests use as a reference.
"""
