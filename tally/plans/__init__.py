"""End-to-end jobs: each binds operators to its input tables.

Every job is a function ``(spark, base_dir, **params) -> DataFrame`` that
reads its tables from ``base_dir`` and returns the result lazily; jobs that
write files or tables take the output location as a parameter.
"""
