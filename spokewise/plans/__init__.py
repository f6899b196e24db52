"""The study's batch jobs, one package per domain.

A job has the signature ``job(spark, data_dir)`` and returns a DataFrame. A job that writes tables also takes
``out_dir``, the root of a :class:`~spokewise.sources.workspace.Workspace`. If a job can be expressed in plain
SQL, the package's ``sql`` folder contains a DuckDB reference query, and the tests compare the two results.
"""
