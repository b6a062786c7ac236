"""Whole jobs built from the operators.

Every job function takes ``(spark, tables_dir)``: the session and the folder
holding the Parquet tables (``rates``, ``users``, ``books``,
``rating_files``, ``score_requests``), and returns a DataFrame.
"""
