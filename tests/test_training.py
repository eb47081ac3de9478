"""Point-in-time features against the plain restatement, run anew over what was known at each moment."""

import datetime as dt
import random

from airloom.operators.hindsight import history_as_served
from airloom.plans.training import point_in_time_training_set


def test_history_reaches_past_readings_that_had_not_landed(spark):
    rng, start = random.Random(8), dt.datetime(2024, 1, 1)
    polls = []
    for i in range(400):  # made-up polls, of which a hundred in a row land late and some are corrected or withdrawn
        made = start + dt.timedelta(hours=i)
        first = made + dt.timedelta(hours=300 if 100 <= i < 200 else rng.choice([0, 0, 0, 5]), minutes=1)
        second = first + dt.timedelta(hours=rng.randint(1, 90))
        versions = [(first, second, float(i)), (second, rng.choice([None, second + dt.timedelta(hours=3)]), rng.choice([None, -float(i)]))]
        polls.append(("x", made, first, versions))
    schema = "city string, timestamp timestamp, served_at timestamp, versions array<struct<since:timestamp,until:timestamp,aqi:double>>"
    found = {r.timestamp: r.aqi_history for r in history_as_served(spark.createDataFrame(polls, schema), 86400).collect()}
    assert len(found) == 400
    for at, (_, made, served, _) in enumerate(polls):
        known = [aqi for p in polls[:at] for since, until, aqi in p[3] if since <= served and (until is None or served < until)]
        assert found[made] == [a for a in known[-48:] if a is not None]
