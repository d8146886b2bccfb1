"""The call messages in this file are synthetic test data."""

import json

from trunkwatch.plans.calls.raw_messages import list_call_routes
from trunkwatch.sources.endpoints import Folder
from trunkwatch.streaming.job import Replay, create_scratch_output

CALL = {
    "from_address": "+4930123",
    "from_location": "Berlin",
    "to_address": "+1555",
    "to_location": "Ohio",
}


def test_formats_routes_for_complete_messages_and_logs_invalid_ones(spark, tmp_path):
    complete = [
        json.dumps(CALL),
        json.dumps({**CALL, "to_address": 1555, "to_location": None}),
    ]
    invalid = ['{"from_address": "+4930123"}', "[]", "x" * 150, "", None]
    topic = str(tmp_path / "topic")
    output = create_scratch_output(spark)
    log = create_scratch_output(spark)
    spark.createDataFrame(
        list(enumerate(complete + invalid)), "record_id long, payload string"
    ).write.parquet(topic)

    report = list_call_routes(Replay(spark), Folder(topic), output, log)

    assert dict(output.read(spark, "record_id bigint, route string").collect()) == {
        0: "CALL: +4930123 (Berlin) -> +1555 (Ohio)",
        1: "CALL: +4930123 (Berlin) -> 1555 (null)",
    }
    logged = dict(log.read(spark, "record_id bigint, excerpt string").collect())
    assert logged == {2: invalid[0], 3: "[]", 4: "x" * 100, 5: "", 6: None}
    assert (report["routes"], report["incomplete"]) == (2, 5)
