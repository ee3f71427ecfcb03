"""End-to-end jobs: each reads a folder of Parquet tables and returns a DataFrame.

Jobs that write tables (silver, gold, models, score and alert logs) write
them under a new run folder inside the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote.
"""
