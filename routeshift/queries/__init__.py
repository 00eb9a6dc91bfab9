"""Predefined queries over a data directory: GTFS files, Parquet tables, an ingested feed or a stored model.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; any further arguments are optional. Queries
that write files accept an ``out_dir`` and overwrite files of the same name in it. If it is omitted, they write
to a new directory in the shared workspace.

Alongside each topic's code, ``NAME.sql`` is a reference implementation of query ``NAME`` in plain DuckDB SQL,
written for clarity rather than speed. The tests compare the two results; see :mod:`routeshift.queries.catalog`.
"""
