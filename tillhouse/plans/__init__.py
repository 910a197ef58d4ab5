"""Batch jobs, grouped by domain.

Every module has two layers. Transformations take DataFrames, or a snapshot of them, and return
DataFrames. Jobs take ``(spark, source)``, where ``source`` is the input directory; those that
publish tables also take a ``target`` directory. A ``.sql`` file next to a job defines its expected
result in DuckDB SQL, as an independent check.
"""
