"""Named jobs over a folder of stored tables.

Each job takes a SparkSession and the folder that holds the tables
(``meta_lines``, ``meta_typed``, ``catalog_current``, ``ingest_runs``,
``batch_log``, ``table_specs``) and returns a DataFrame. Jobs that write
tables write them under a fresh folder in the session's shared checkpoint
folder and return what they wrote, read back.
"""
