"""quillstat: statistical studies of large tables, written as Spark jobs.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), a
streaming job (``streaming``) and the named study jobs that wire them to a
folder of Parquet tables (``plans``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
