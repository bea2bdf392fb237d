"""Named jobs: each reads the tables of a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **params)``. Jobs that
change a table write a new version or an append under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back; the input folder is never modified.
"""
