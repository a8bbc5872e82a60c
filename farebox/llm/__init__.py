"""Training-data operators: quality, duplicates, privacy, mixing, sharding, tokenization, licenses.

Each module holds one operator as functions of DataFrames; ``queries`` holds
the named queries over a folder of Parquet tables.
"""
