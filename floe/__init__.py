"""floe: keyed event analytics on Spark SQL and Structured Streaming.

The library is a set of ``DataFrame -> DataFrame`` functions that compose with
``df.transform``.  The same function serves a batch table and a stream wherever
Spark allows it; order-sensitive operators take an explicit sequence column and
never rely on the physical order of rows.

Sub-packages:

* ``floe.sources`` and ``floe.sinks``: typed readers and writers (tables, text,
  CSV lines, topic records in the Kafka column layout, dated Parquet folders).
* ``floe.functions``: column expressions (tokenizers, parsers, formatters,
  integer arithmetic, null-safe nested paths).
* ``floe.operators``: relational operators (grouped reducers, windows,
  watermarks and lateness, running state, partitioning, iteration, user
  function forms).
* ``floe.streaming``: the streaming forms and the helpers that run, stop and
  resume them.
* ``floe.plans``: complete jobs over the event tables, one function per job.
"""

__version__ = "0.1.0"
