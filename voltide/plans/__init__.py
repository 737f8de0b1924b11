"""End-to-end jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the landed Parquet tables
(``<folder>/<table>.parquet``), writes the tables it is responsible for under
the session's shared folder, and returns its result as a DataFrame.
"""
