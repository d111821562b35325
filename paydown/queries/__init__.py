"""Predefined reports over a data folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Reports only wire the input tables to the library's operators and jobs. Any output they write
goes to a scratch folder that exists for the lifetime of the Spark application.
"""
