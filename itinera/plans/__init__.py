"""Ready-made jobs over a folder of tables.

Every function here takes ``(spark, tables_dir)``: a session and the folder
holding the raw tables as ``<name>.parquet``. It pins the session time zone to
UTC, reads the tables it needs with their pinned schemas and returns the
result as a DataFrame; jobs that publish tables write them under the shared
checkpoint folder first and return what they wrote.
"""
