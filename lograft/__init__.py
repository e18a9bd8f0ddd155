"""Log ingestion and indexing on Spark.

Reads JSON application logs from a Kafka topic (or its stored dump and
archived files), normalises every record into a flat ``map<string,string>``,
sets bad records aside with a reason, batches records per container and time
window, sends the batches to a search index and reports failed requests as
data.  The same DataFrame transforms serve live streaming and backfill.
"""
