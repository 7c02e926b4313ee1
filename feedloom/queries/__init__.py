"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that write output take a third argument, ``home``, and resume from the state stored there.
If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.

Each module has a ``_sql`` counterpart with equivalent queries in DuckDB SQL. The tests compare the
results of the two implementations.
"""
