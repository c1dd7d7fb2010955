"""promptmeter: LLM request telemetry on Spark.

Ingests prompt and response events from a topic feed, validates and
redacts them, lands them as Parquet partitioned by arrival hour, joins each
prompt to its responses and rolls the result up per activity day and model
(requests, exact p95 latency, cost, error rate). Reports for a dashboard read
the daily rollup.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark SQL expressions, so the same code runs on batch and
streaming DataFrames and stays inside whole-stage code generation.
"""

__version__ = "0.1.0"
