"""Structured Streaming jobs over message topics.

A topic is read either from Kafka (when the Kafka connector is on the
classpath) or from a folder of message files with the columns
``topic, partition, offset, key, value, ts`` (the layout a topic dump or
an upstream job appends). Every job keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off, and every sink is
either Spark's exactly-once file sink or a ``foreachBatch`` writer that
overwrites one folder per batch id, so a replayed batch changes nothing.
"""
