"""Jobs: operators bound to the feed's tables and to sinks.

Every job takes ``(spark, tables_dir)``: the session and the folder holding
the feed's Parquet tables.  Jobs that write tables write them under a new
run folder below the session's ``spark.checkpoint.dir`` and return what was
written, read back.
"""
