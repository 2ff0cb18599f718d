"""Ready-made jobs over the incident tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns its result as a DataFrame. Jobs that keep outputs
(typed tables, models, stream sinks) write them below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). Where a job's result can be
stated in plain SQL, the SQL sits beside it as a constant named after the job;
it runs on DuckDB over views named after the tables and serves as a check.
"""
