"""Landing of recovered messages beside the ones that were accepted at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from promptmeter.operators.contracts import accepted_prompts, accepted_responses
from promptmeter.sources.landed import (
    LANDED_SCHEMAS, PROMPTS, RESPONSES, landed_path, path_exists, read_landed, write_landed)

#: What tells an event at one feed position from another.
EVENT_KEY = ["topic", "partition", "offset", "prompt_id", "event_type", "ts"]


def land_recovered(recovered: DataFrame, landing_root: str) -> dict[str, int]:
    """Append recovered rows to the landed tables; returns the rows per table.

    Events that a table already holds are left out, so a second run lands nothing
    and a run repeated after a failure lands only what is missing. Of the landed
    history, only the keys of events with a recovered prompt id are compared.
    """
    spark, written = recovered.sparkSession, {}
    for kind, select in ((PROMPTS, accepted_prompts), (RESPONSES, accepted_responses)):
        rows = select(recovered)
        if path_exists(spark, landed_path(landing_root, kind)):
            landed = read_landed(spark, landing_root, kind).select(EVENT_KEY).join(
                rows.select("prompt_id").distinct(), "prompt_id", "left_semi")
            old, new = landed.alias("old"), rows.alias("new")
            same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in EVENT_KEY]
            rows = new.join(old, same, "left_anti")
        seen = Observation(f"recovered_{kind}")
        rows = rows.select(LANDED_SCHEMAS[kind].names).observe(seen, F.count(F.lit(1)).alias("rows"))
        write_landed(rows, landing_root, kind)
        written[kind] = int(seen.get["rows"])
    return written
