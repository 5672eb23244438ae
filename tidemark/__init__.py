"""tidemark: change-data-capture replication on Spark.

A replica is a typed snapshot taken at a log coordinate plus every later row
change applied in log order. tidemark loads snapshots, stages and replays
change logs in batch or with Structured Streaming, follows schema changes,
quarantines bad rows and reports lag, key violations and log health, using
only the DataFrame and Spark SQL APIs.

Sub-packages:

* ``sources``   readers for catalogs, dumps, staged logs and raw log tails;
  CSV dialect; durable sinks (staged log, ledger, table versions).
* ``functions`` column expressions: coordinates, JSON row images, type
  conversion and checks, DDL statement analysis.
* ``operators`` DataFrame-to-DataFrame jobs: log hygiene, replay, schema
  evolution, audits.
* ``plans``     ready-made jobs over a folder of tables, one per report.
* ``streaming`` Structured Streaming capture, counting and replication.
"""

__version__ = "0.1.0"
