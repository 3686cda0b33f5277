"""Jobs and queries composed from sources, functions and operators.

Functions named ``*_query`` take ``(spark, tables_dir)``, where ``tables_dir``
is a folder holding the input tables as ``<name>.parquet``, and return a
DataFrame. Lower-level functions take DataFrames.
"""
