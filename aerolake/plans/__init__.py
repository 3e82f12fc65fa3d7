"""Jobs and analyses, with one package per subject area.

Each package contains DataFrame transformations and the jobs that write their results. Its ``queries`` module exposes
them as ``(spark, data_dir)`` functions that read from a directory of input tables. The ``.sql`` files are equivalent
reference queries that the tests compare against.
"""
