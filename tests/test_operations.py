"""Laws of erasure and repair, and cases of capacity and regressions worked out by hand."""

from collections import Counter
from promptmeter.plans import cleanup
from promptmeter.sources.landed import read_landed, read_model_daily
from promptmeter.sources.tables import read_prompt_log, read_response_log

EVENT = "prompt_id string, model string, ts string"


def rows(df, *columns):
    return Counter(map(str, (df.select(*columns) if columns else df).collect()))


def test_repair_changes_nothing_twice(spark, data_dir, run_dir):
    root = f"{data_dir}/odd"
    prompts, responses = read_prompt_log(spark, root), read_response_log(spark, root)
    kept = cleanup.repair_landed(spark, prompts, responses, run_dir)
    assert [df.agg({"copies": "sum"}).first()[0] for df in kept] == [prompts.count(), responses.count()]
    written = [read_landed(spark, run_dir, kind, df.schema) for kind, df in
               (("prompts", prompts), ("responses", responses))]
    assert [set(df.columns) for df in written] == [set(prompts.columns), set(responses.columns)]
    again = cleanup.repair_landed(spark, *written, f"{run_dir}/again")
    for first, second in zip(kept, again):
        assert second.where("copies > 1").count() == 0
        columns = ["prompt_id", "ts", "date", "hour"]
        assert rows(first, *columns) == rows(second, *columns)
