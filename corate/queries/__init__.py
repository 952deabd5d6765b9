"""Predefined queries over a data folder, each a function ``(spark, data_dir) -> DataFrame``.

``corate.sources.tables`` lists the folder's tables. Queries that also write data take an ``output``
folder, which defaults to a new one in the shared folder. Each module has a companion ``*_sql``
module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
