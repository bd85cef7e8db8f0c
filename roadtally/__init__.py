"""roadtally: batch analytics of a road-accident register on Apache Spark.

The register comes as four related tables (accidents, places, vehicles and
persons, linked by the accident id ``Num_Acc``) or as the delivered
``;``-separated text files.  roadtally parses them under declared schemas,
validates and deduplicates them repeatably, stores them as partitioned Parquet
(Silver), and computes report tables (Gold) from reusable DataFrame operators.

Packages:

* ``sources``    delimited-text parsing and Parquet layer storage
* ``functions``  column expressions (hour parsing, exact rounding, rates)
* ``operators``  deduplication, cleaning, joins, pre-aggregation, ranking
* ``plans``      reports, audits, layered runs and job entry points
* ``streaming``  incremental ingestion and continuously updated reports
"""

__version__ = "0.1.0"
