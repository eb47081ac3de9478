"""Judging landed responses: only a text that is one JSON value and nothing else counts as JSON."""

import json

from pyspark.sql import functions as F

from airloom.operators.landing import rejects, with_verdicts
from airloom.schemas import CURRENT_WEATHER_KEYS, HOURLY_FIELDS

GOOD = '{"status": "ok", "data": {"aqi": 5}}'

#: Made-up bodies: (body, accepted as an air response, reason; None stands for the whole body)
AIR_BODIES = [
    (GOOD, True, None),
    (f" \n{GOOD}\t ", True, None),
    (f"{GOOD}]", False, None),
    (f"{GOOD}] junk", False, None),
    (f"{GOOD}],[1", False, None),
    (f"{GOOD},0] junk", False, None),
    (f"{GOOD} junk", False, None),
    (f"{GOOD}{GOOD}", False, None),
    (f"{GOOD}, 1", False, None),
    (GOOD[:-1], False, None),
    ("", False, None),
    ("null", False, None),
    ('["ok"]', False, None),
    ('{"status": "error", "data": "over quota"}', False, "over quota"),
    ('{"status": "OK", "data": {"aqi": 5}}', False, None),
    ('{"data": "no status"}', False, "no status"),
]


def test_air_bodies_with_anything_around_the_json_are_rejected(spark):
    rows = [(str(i), "airq", body) for i, (body, _, _) in enumerate(AIR_BODIES)]
    landed = spark.createDataFrame(rows, "city string, provider string, body string").withColumn("fetched_at_utc", F.current_timestamp())
    found = {int(r.city): (r.accepted, r.reason) for r in with_verdicts(landed).collect()}
    for i, (body, accepted, reason) in enumerate(AIR_BODIES):
        assert found[i] == (accepted, None if accepted else reason or body), body
    assert rejects(with_verdicts(landed)).count() == sum(not accepted for _, accepted, _ in AIR_BODIES)


def test_weather_bodies_need_their_keys_and_nothing_after_them(spark):
    whole = {"current_weather": dict.fromkeys(CURRENT_WEATHER_KEYS), "hourly": {source: [] for source, _ in HOURLY_FIELDS}}
    lacking = {**whole, "hourly": {source: [] for source, _ in HOURLY_FIELDS[1:]}}
    bodies = [json.dumps(whole), json.dumps(whole) + "]", json.dumps(lacking)]
    landed = spark.createDataFrame([(str(i), "meteo", b) for i, b in enumerate(bodies)], "city string, provider string, body string")
    found = {r.city: (r.accepted, r.reason) for r in with_verdicts(landed).collect()}
    assert found["0"] == (True, None)
    assert found["1"] == (False, "weather body is not valid JSON")
    assert found["2"] == (False, f"weather body lacks hourly.{HOURLY_FIELDS[0][0]}")
