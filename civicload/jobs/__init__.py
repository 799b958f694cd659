"""Runnable jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed and stored tables as Parquet
datasets (``complaint_rows.parquet``, ``zip_profiles.parquet`` and so on).
Each job returns a lazy DataFrame; jobs that publish tables also write them
under the session's shared work folder.
"""
