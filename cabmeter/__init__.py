"""cabmeter: taxi trip analytics on Spark.

Loads raw trip records, cleans them with the duration and fare rule sets,
derives time, speed and zone features, profiles the cleaned tables, fits
clustering and regression models with MLlib, and ingests trip files in batch
or as a stream.  Every operator is a DataFrame-to-DataFrame function; only
small aggregates and model parameters ever reach the Spark driver.
"""

__version__ = "0.1.0"
