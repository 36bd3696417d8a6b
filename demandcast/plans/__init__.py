"""Jobs: each reads the input tables in a folder, runs its operators and
returns (and, where the job produces a table, writes) the result.

Every job is a function ``job(spark, source_dir) -> DataFrame``.
"""
