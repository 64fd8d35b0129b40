"""Order-fulfilment analytics on Spark.

Builds an On-Time-In-Full (OTIF) star schema from raw sales, invoicing, stock
and purchasing extracts, traces poor service back through purchasing and
stock, audits the data, and profiles the sources.  Every job is a composition
of Spark DataFrame operations, so Catalyst plans it and the cluster runs it.

Layout
------
``sources``    declared extract schemas, schema-checked readers, current rows
``functions``  column expressions: OTIF measures, exact rates, name keys
``operators``  DataFrame -> DataFrame building blocks (dimensions, fact,
               analyses, audits, profiles, reports, sketches, graphs)
``plans``      runnable jobs ``job(spark, source_dir)`` and their checking SQL
``streaming``  Structured Streaming intake and incremental aggregates
"""

__version__ = "0.1.0"
