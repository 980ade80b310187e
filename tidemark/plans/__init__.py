"""Queries and jobs over a folder of snapshot tables.

Every public function here takes ``(spark, root)`` — a session and the folder
holding the ``<table>.parquet`` snapshots — and returns a DataFrame.  Jobs
that publish tables take an optional ``out_dir`` as well.
"""
