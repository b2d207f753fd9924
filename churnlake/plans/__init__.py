"""Layer jobs: bronze ingest, silver build, gold tables, model, refresh.

Functions named after a report take ``(spark, source_dir)``: the folder of
the delivered Parquet tables. They build what they need from it and return
a DataFrame; the ``*_df`` helpers take DataFrames for reuse and tests.
"""
