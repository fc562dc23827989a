"""Jobs: each reads the tables of a data folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds ``<table>.parquet`` for the
tables of the data set; the business parameters are keyword arguments with the
production defaults.
"""
