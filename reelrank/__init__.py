"""reelrank: a movie recommender and trending-releases snapshot on Spark.

Modules are grouped by role: ``sources`` reads and writes tables and files,
``functions`` holds column expressions, ``operators`` the DataFrame-to-
DataFrame building blocks, ``plans`` the end-to-end jobs over a data folder,
and ``streaming`` the incremental versions of the ingest and snapshot jobs.
"""
