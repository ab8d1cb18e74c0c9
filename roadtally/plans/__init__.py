"""Jobs: each reads the tables in a folder and returns (or writes) a result.

Every job takes the Spark session and the folder holding the tables as
``<name>.parquet``, plus its own parameters with defaults.
"""
