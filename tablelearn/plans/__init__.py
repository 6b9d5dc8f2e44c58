"""Jobs and queries, one package per domain.

A job takes DataFrames and an output directory. A query takes ``(spark, data_dir)``, reads its
input tables from that directory, and writes any persisted output to the shared directory.
"""
