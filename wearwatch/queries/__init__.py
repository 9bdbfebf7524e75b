"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

See ``dataset`` for the tables in the data directory. Queries that run a job write to a new output
directory under the shared checkpoint directory. To set the output path, call the job in ``plans``
or ``streaming`` directly.
"""
