"""sahifa: Spark jobs that turn polled news feeds into analysis-ready article tables.

The package is organised by role:

* ``sahifa.functions``  column expressions (text, binary framing, Avro encoding, dates)
* ``sahifa.operators``  DataFrame transforms (ingest, wire decode, clean, enrich, analytics)
* ``sahifa.sources``    readers and writers for landed tables, topic logs and the warehouse
* ``sahifa.plans``      complete batch jobs over a folder of tables, one function per query
* ``sahifa.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
