"""Named queries over a data directory, each a function of `(spark, data_dir)`.

Queries that write output use a new directory under `spark.checkpoint.dir`. To override the output
path or any other setting, call the underlying job or operator. If a query can be expressed in SQL,
its package contains an equivalent `.sql` file of the same name.
"""
