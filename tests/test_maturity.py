"""When labels settle, on versions made up for the test."""

import datetime

from tarmac.operators.maturity import settled_at


def test_a_flight_settles_with_the_first_version_of_its_last_run(spark):
    cases = {1: ["5"], 2: ["5", "7"], 3: ["5", "7", " 7 ", "+7"], 4: ["7", "5", "7"], 5: ["NA", None, "x"], 6: ["NA", "3", "NA"], 7: ["3", "3"]}
    day = lambda i: datetime.datetime(2023, 5, 1 + i, tzinfo=datetime.timezone.utc)
    rows = [(k, day(i), v) for k, values in cases.items() for i, v in enumerate(values)]
    versions = spark.createDataFrame(rows + rows[-2:], "flight_id long, received_at timestamp, ArrDelay string")
    found = {r.flight_id: r.settled_at.day - 1 for r in settled_at(versions).collect()}
    assert found == {1: 0, 2: 1, 3: 1, 4: 2, 5: 0, 6: 2, 7: 0}
