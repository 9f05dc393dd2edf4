"""weft: batch and streaming data jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``weft.sources``   readers for text, JSON lines, Parquet and Avro container files
* ``weft.sinks``     writers for text, delimited, CSV, Parquet, routed and Avro output
* ``weft.functions`` column expressions (string splitting, strict integer parsing,
                     hex, Avro binary encoding and decoding)
* ``weft.operators`` DataFrame-to-DataFrame operators (joins, aggregates, keyed
                     tables, schema fitting, user callbacks)
* ``weft.streaming`` Structured Streaming jobs over message topics
* ``weft.plans``     complete jobs over named tables, each a function of
                     ``(spark, base_dir)`` returning a DataFrame
"""

__all__ = ["sources", "sinks", "functions", "operators", "streaming", "plans"]
