"""End-to-end jobs: read the input tables under a root folder, run the
operators, write what the job must keep, and return the result DataFrame.

Every job takes ``(spark, root)``; ``root`` is the folder holding the input
Parquet tables.
"""
