"""Named queries: entry points that run each job and report on a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables accept an
optional ``output`` folder, which defaults to a new one inside the cluster's shared folder.
"""
