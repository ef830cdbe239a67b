"""Predefined jobs. Each takes a Spark session and a data folder and returns a DataFrame.

Jobs that write output take a ``target`` folder, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
