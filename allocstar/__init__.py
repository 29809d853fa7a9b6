"""allocstar: research-computing allocation and usage analytics on Spark.

The package turns raw inputs of an allocations programme -- scheduler accounting
logs from many sites, the relational allocations source, account and identity
maps, and public-cloud funds and spend -- into a star schema and answers grouped,
time-series and drill-through questions over it, in batch or incrementally.

Every public function takes and returns Spark DataFrames (or writes them to a
path given as an argument); nothing is collected to the driver.
"""

__version__ = "0.1.0"
