"""tessera: turn messy public-data extracts into clean tables and answers on Spark.

The package is a set of plain functions over DataFrames and Columns:

* ``tessera.functions``  column expressions (text cleaning, number and date parsing, formatting)
* ``tessera.operators``  table operators (aggregates, ranking, joins, reshaping, statistics, geometry)
* ``tessera.sources``    readers and writers (CSV, JSON, HTML tables, paged services, workbooks, boundary archives)
* ``tessera.plans``      ready-made analyses (payroll, transit, playlists, elections, box office, page ingest)
* ``tessera.streaming``  incremental landing of fetched pages with Structured Streaming
"""

__version__ = "0.1.0"
