"""End-to-end jobs.  Each takes ``(spark, data_dir, ...)``, reads the archive
tables under ``data_dir`` and returns the job's result as a DataFrame.

Jobs that produce reports or tables also write them, under ``output_dir`` when
given, else under a fresh run folder of the session's shared work folder.
"""
