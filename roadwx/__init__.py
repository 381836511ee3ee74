"""roadwx: road-accident and hourly-weather analytics on Spark.

The package turns dirty accident records and hourly weather observations
into a typed, weather-enriched "one big table" (the mart), runs data-quality
checks over it and computes dashboard reports. Every step is a DataFrame
transformation so Catalyst and AQE plan the work for the cluster.

Layout:
    functions   Column -> Column helpers (text cleaning, typing, rounding, JSON)
    operators   DataFrame -> DataFrame building blocks (keys, joins, enrichment,
                quality checks, reports, provider parsing)
    sources     readers and writers (legacy CSV, Parquet tables, JDBC, publishing)
    plans       the accident/weather models and the named jobs over a table folder
    streaming   Structured Streaming variants of the load, dedup and enrich jobs
"""

__version__ = "0.1.0"
