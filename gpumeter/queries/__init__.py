"""Predefined report queries over a :class:`~gpumeter.sources.dataset.Dataset`.

Each query is a function ``(spark, data_dir) -> DataFrame`` that uses the default settings. Queries
expressible in plain SQL have a matching ``*_SQL`` constant with a DuckDB reference implementation,
which reads views named after the tables. The reference SQL favors clarity over scalability, and
the tests compare each query's result against it.
"""
