"""Jobs over the regional statistics and municipal governance tables.

Each job has a DataFrame-level function (inputs in, result out) and an entry
point ``name(spark, base_dir)`` that reads the tables from ``base_dir`` and
returns the result DataFrame.  Where a job's result can be stated in SQL, the
SQL sits beside it as a ``*_SQL`` constant over views named like the tables.
"""
