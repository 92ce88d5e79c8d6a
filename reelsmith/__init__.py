"""Turn messy, overlapping film sources into clean analytical tables with Spark.

The packages are layered, from lowest to highest:

``functions``  column expressions: JSON cells, CSV text, money, dates, durations, casts
``operators``  domain-independent DataFrame transformations
``sources``    readers for files and deliveries, and the Parquet and JDBC targets
``plans``      film ETL jobs: cleaning, the catalog, loads, audits and reports
``models``     machine learning jobs
``streaming``  restartable jobs that keep stored tables up to date
``queries``    predefined ``(spark, data_dir)`` entry points over a directory of source tables
"""

__version__ = "0.1.0"
