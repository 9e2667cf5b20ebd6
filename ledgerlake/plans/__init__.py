"""Ready-made jobs: each reads the input tables from a folder and returns one frame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` and
works on the whole tables; the frames are lazy, so nothing runs until the
caller acts on them.  Jobs that keep result tables (upserts, loads) write
under the session's shared folder (``spark.checkpoint.dir``) and return a
read of what they wrote.
"""
