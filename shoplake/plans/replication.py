"""Bounded catch-up replication of the fact: repeat extract-and-load rounds until the target is current.

Each round reads the target's mark, loads source rows with ``mark < id < mark + span`` into the lake and the
target (one folder per round, so a retried round replaces itself), and writes an audit row. A round whose
range is empty while the source still has larger ids starts just below the next source id instead, so a gap
in the ids wider than one range cannot stall replication. A round finishes both writes before the next mark
is read; a run that follows a failed one first copies the round that the lake lacks from the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake import audit
from shoplake.operators.incremental import extract_key_range, high_water_mark
from shoplake.sources.lake import BatchTable


def catch_up(spark: SparkSession, source: DataFrame, target: BatchTable, lake: BatchTable, log_path: str,
             span: int = 1_000_000, key: str = "id", program: str = "fact_catchup") -> int:
    """Run rounds until no source key exceeds the mark; returns the number of rounds."""
    loads = target.loads(spark)
    first_round = 0 if loads is None else (loads.agg(F.max("batch_id")).collect()[0][0] or 0) + 1
    if first_round and not lake.complete(spark, first_round - 1):
        lake.write(target.batch(spark, first_round - 1), first_round - 1)
        audit.log_rows(spark, log_path, "INFO", program, f"round {first_round - 1}", "completed in the lake")
    mark = high_water_mark(target.read(spark), key, 0)
    rounds = 0
    while True:
        next_key = source.where(F.col(key) > F.lit(mark)).agg(F.min(key)).collect()[0][0]
        if next_key is None:
            break
        start = mark if next_key < mark + span else next_key - 1
        obs = Observation(f"{program}-{rounds}")
        rows = extract_key_range(source, key, start, span)
        batch_id = first_round + rounds
        # The round is read from the source once, into the target; the lake copy is made from that batch.
        target.write(rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(key).alias("top")), batch_id)
        lake.write(target.batch(spark, batch_id), batch_id)
        loaded, mark = obs.get["rows"], max(mark, obs.get["top"])
        audit.log_rows(spark, log_path, "INFO", program, f"round {batch_id}",
                       f"loaded {loaded} rows with {start} < {key} < {start + span}")
        rounds += 1
    return rounds
