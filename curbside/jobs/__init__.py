"""Ready-made jobs: each takes ``(spark, data_dir)``, reads the landed feed tables
``<data_dir>/<feed>.parquet`` and returns the job's result as a DataFrame.

Jobs that write tables (landing, cleaning, staging, gold) write them under the
session's shared folder (see ``curbside.config``) and return what they wrote, read
back from storage.
"""
