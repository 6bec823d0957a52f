"""End-to-end jobs: each reads a folder of landed tables and returns a DataFrame.

Every job takes ``(spark, base_dir, ...)`` where ``base_dir`` holds one
``<table>.parquet`` per landed table, plus keyword parameters with
defaults.  Jobs that write tables put them in a fresh folder under the
session's checkpoint folder and return what they wrote.
"""
