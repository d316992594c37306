"""The replication cycle of all six tables: extract by mark, publish one topic per table, stream-ingest.

The fact is extracted as the next bounded id range above the target's mark, the timestamped dimensions as
rows changed since their target copy's last update, the lookups as keys above their target's maximum. Each
topic is then drained into its insert-only target and the CSV lake by the streaming ingest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.messages import encode_messages
from shoplake.jobs.ingest import table_ingest
from shoplake.jobs.messages import extract_changed, extract_fact, extract_lookup, publish_with_audit
from shoplake.schemas import SPECS
from shoplake.session import work_dir
from shoplake.sources.tables import ShopTables
from shoplake.sources.topics import directory_topic_stream, read_topic_table, topic_path


# The fact topic is spread over this many partitions by primary key, so consumers can read it in parallel.
FACT_TOPIC_PARTITIONS = 4


def _extract(t: ShopTables, name: str) -> DataFrame:
    spec = SPECS[name]
    source = getattr(t, name)
    if name == "fct_prod":
        return extract_fact(source, t.target_fct_prod, spec.span)
    if spec.lookup:
        return extract_lookup(source, spec, None)
    # Inclusive: rows stamped in the mark's own second are sent again; the ingest guard drops repeats.
    return extract_changed(source, spec, None, inclusive=True)


def replicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one replication cycle for every table; returns (table_name, published, loaded) per table.

    The tables are independent: their extracts are published concurrently, and their six ingest streams
    run as concurrent streaming queries. The fact's target starts as the given target copy; the other
    targets start empty.
    """
    t = ShopTables(spark, data_dir)
    out = work_dir(spark, "replicate_tables")
    topics = f"{out}/topics"
    names = list(SPECS)

    def publish_one(name: str) -> None:
        publish_with_audit(spark, encode_messages(_extract(t, name), SPECS[name]), topics, name,
                           f"{out}/log", "replicate_tables",
                           FACT_TOPIC_PARTITIONS if name == "fct_prod" else 1)

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        list(pool.map(publish_one, names))
    targets, queries = {}, []
    for name in names:
        base = t.target_fct_prod if name == "fct_prod" else None
        ingest, targets[name] = table_ingest(SPECS[name], f"{out}/{name}", base, program="replicate_tables")
        stream = directory_topic_stream(spark, topic_path(topics, name))
        queries.append(ingest.run(stream, f"{out}/{name}/checkpoint", available_now=True))
    for query in queries:
        query.awaitTermination()
    counts = []
    for name in names:
        published = read_topic_table(spark, topic_path(topics, name)).count()
        base = targets[name].base
        loaded = targets[name].read(spark).count() - (base.count() if base is not None else 0)
        counts.append((name, published, loaded))
    return spark.createDataFrame(counts, "table_name string, published bigint, loaded bigint")


def replicate_dimension(spark: SparkSession, source: DataFrame, target: DataFrame, table: str) -> DataFrame:
    """One replication cycle of a timestamped dimension into an existing target copy; returns the target.

    Rows changed at or after the target's last update are published and streamed in; keys the target
    already holds are dropped (loading is insert-only, and the audit log counts the dropped rows).
    """
    spec = SPECS[table]
    out = work_dir(spark, f"replicate_{table}")
    topics = f"{out}/topics"
    changed = extract_changed(source, spec, target, inclusive=True)
    publish_with_audit(spark, encode_messages(changed, spec), topics, table, f"{out}/log", "replicate_dimension")
    ingest, copy = table_ingest(spec, f"{out}/{table}", target, program="replicate_dimension")
    ingest.run(directory_topic_stream(spark, topic_path(topics, table)), f"{out}/checkpoint").awaitTermination()
    return copy.read(spark)
