"""Jobs: each reads the tables under a folder, runs its reports and writes what it must.

Every job is a function of ``(spark, tables_dir)`` returning a DataFrame.
Outputs go under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names storage every executor
can reach.
"""
