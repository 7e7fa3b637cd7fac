"""Queries and jobs over a folder of source tables.

Every function here takes ``(spark, data_dir, ...)``, reads the tables it needs from
``data_dir`` and composes operators. Jobs that write take an output folder; when none is given
they use a fresh folder under the session's shared work area.
"""
