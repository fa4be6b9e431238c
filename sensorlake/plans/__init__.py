"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(plus optional parameters) and returns its result as a DataFrame.

Jobs that write (rejects, upserts, streams) write into a fresh folder under
the cluster's shared checkpoint folder and return what they read back.
"""
