"""End-to-end jobs.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet``, and returns its result as a DataFrame.  Jobs
with table outputs also take ``output_dir``; when it is given they write
their tables there and return the written main table read back.
"""
