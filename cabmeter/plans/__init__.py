"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

Beside each job sits, where one exists, a DuckDB SQL text that states the same
result over the raw tables; the tests compare the two.
"""
