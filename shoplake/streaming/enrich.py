"""Stream enrichment: attach dimension attributes to each event as it arrives, keeping events whose lookups
miss, and append the enriched rows with Spark's exactly-once file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.enrich import lookup_enrich


def enrich_stream(events: DataFrame, products: DataFrame, category: DataFrame, event_types: DataFrame,
                  path: str, checkpoint: str, available_now: bool = True,
                  interval: str = "5 seconds") -> StreamingQuery:
    """Start a query appending left-enriched events to Parquet at ``path`` (stream-static joins)."""
    enriched = lookup_enrich(events, products, category, event_types)
    writer = (enriched.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
