"""Jobs: each reads the raw tables of a dataset folder and returns a result.

Every job takes the Spark session and the folder holding the raw Parquet
tables. Jobs that maintain stored tables write them through a TableStore
(by default under the session's shared checkpoint folder) and return the
stored rows read back.
"""
