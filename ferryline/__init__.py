"""ferryline: routing and auditing of Avro message streams on Spark.

The library decodes bare Avro payloads with column expressions, copies each
message unchanged to a topic chosen by one of its fields, reconciles source
topics with what arrived in the target topics, audits topic logs and consumer
positions, and reports throughput per burst of traffic.  Every operator is a
function from DataFrame to DataFrame, usable in batch and, where Spark
allows, in Structured Streaming.

Sub-packages:
  functions  column-level building blocks (Avro decode, topic names, text)
  sources    topic logs, consumer commits, job configurations and sinks
  operators  routing, reconciliation, metering, log audits, ordered scans
  plans      end-to-end batch jobs over a folder of tables
  streaming  the same jobs as restartable Structured Streaming queries
"""

__version__ = "0.1.0"
