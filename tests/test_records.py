"""The record contract: decoding and verdicts of single messages."""

import pytest
from pyspark.sql import functions as F

from clicktally.functions.records import apply_contract, encode_event, parse_messages, parse_object
from clicktally.plans.topic import recover_aliased

VALID = '{"userId":1234,"postcode":"SW19","webpage":"www.website.com/index.html","timestamp":1611662684000}'

# Made-up messages for the test, each a variant of the valid event above.
CASES = [
    (VALID, None, True, (1234, "SW19", "www.website.com/index.html", 1611662684000)),
    ('{"user_id":1234,"postcode":"SW19","webpage":"w","timestamp":1}', "unknown_field", False, (None, "SW19", "w", 1)),
    ('{"userId":1,"postCode":"SW19","webpage":"w","timestamp":1}', "unknown_field", False, (1, None, "w", 1)),
    ('{"userId":1,"postcode":"SW19","webpage":"w"}', "missing_field", False, (1, "SW19", "w", None)),
    ('{"postcode":"SW19","webpage":"w","timestamp":1}', "missing_field", True, (None, "SW19", "w", 1)),
    ('{"userId":null,"postcode":"SW19","webpage":"w","timestamp":1}', "missing_field", True, (None, "SW19", "w", 1)),
    ('{"userId":"12","postcode":"SW19","webpage":"w","timestamp":"-5"}', None, True, (12, "SW19", "w", -5)),
    ('{"userId":1,"postcode":48546,"webpage":"w","timestamp":1}', None, True, (1, "48546", "w", 1)),
    ('{"userId":1,"postcode":"SW19","webpage":"w","timestamp":1.5}', "bad_type", False, (1, "SW19", "w", None)),
    ('{"userId":1,"postcode":"SW19","webpage":"w","timestamp":1e3}', "bad_type", False, (1, "SW19", "w", None)),
    ('{"userId":3000000000,"postcode":"SW19","webpage":"w","timestamp":1}', "bad_type", False, (None, "SW19", "w", 1)),
    ('{"userId":1,"postcode":{"outward":"SW"},"webpage":"w","timestamp":1}', "bad_type", False, (1, None, "w", 1)),
    ('{"userId":true,"postcode":"SW19","webpage":"w","timestamp":1}', "bad_type", False, (None, "SW19", "w", 1)),
    ('{"userId":" 7","postcode":"SW19","webpage":"w","timestamp":1}', "bad_type", False, (None, "SW19", "w", 1)),
    ("{'userId':1,'postcode':'SW19','webpage':'w','timestamp':1}", "malformed", False, (None, None, None, None)),
    ('{"userId":1,"postcode":"SW19"', "malformed", False, (None, None, None, None)),
    ("null", "malformed", False, (None, None, None, None)),
    ("", "malformed", False, (None, None, None, None)),
    ("[1,2]", "malformed", False, (None, None, None, None)),
    ('{"userId":1,"userId":2,"postcode":"SW19","webpage":"w","timestamp":1}', "malformed", False, (None,) * 4),
    (VALID + " trailing", "malformed", False, (None, None, None, None)),
    (VALID + "]", "malformed", False, (None, None, None, None)),
    (VALID + "," + VALID, "malformed", False, (None, None, None, None)),
    ("\n  " + VALID + "\n", None, True, (1234, "SW19", "www.website.com/index.html", 1611662684000)),
    ('{\n "userId": 1,\n "postcode": "A\\u00e9 1",\n "webpage": "w",\n "timestamp": 1\n}', None, True,
     (1, "Aé 1", "w", 1)),
    ('{"userId":1,"postcode":"SW19","webpage":"w","timestamp":1,"sessionId":"s"}', "unknown_field", False,
     (1, "SW19", "w", 1)),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, bytearray(c[0].encode())) for i, c in enumerate(CASES)]
    rows += [(len(CASES), None), (len(CASES) + 1, bytearray(b'{"userId":1,"postcode":"\xff","webpage":"w","timestamp":1}'))]
    df = spark.createDataFrame(rows, "id int, value binary")
    return {r["id"]: r for r in parse_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(judged, i):
    text, reason, countable, fields = CASES[i]
    r = judged[i]
    assert r["reason"] == reason, text
    assert r["valid"] == (reason is None)
    assert r["countable"] == countable
    assert (r["userId"], r["postcode"], r["webpage"], r["ts_ms"]) == fields


def test_missing_and_invalid_bytes_are_malformed(judged):
    assert judged[len(CASES)]["reason"] == "malformed"
    assert judged[len(CASES) + 1]["reason"] == "malformed"


def test_encode_round_trip(spark):
    rows = [(1, "SW19", "w/é?q=\"x\"\\", 5), (None, "A B", "x", -7), (2, None, None, None)]
    df = spark.createDataFrame(rows, "userId int, postcode string, webpage string, ts_ms bigint")
    enc = df.select("*", encode_event().alias("value"))
    back = parse_messages(enc.select(F.col("value").cast("binary").alias("value"), "userId", "postcode", "webpage",
                                     "ts_ms").withColumnRenamed("userId", "u").withColumnRenamed("postcode", "p")
                          .withColumnRenamed("webpage", "w").withColumnRenamed("ts_ms", "t"))
    for r in back.collect():
        assert (r["userId"], r["postcode"], r["webpage"], r["ts_ms"]) == (r["u"], r["p"], r["w"], r["t"])
    first = enc.orderBy(F.col("userId").desc_nulls_last()).first()["value"]
    assert first.startswith('{"userId":') and '"timestamp":' in first
    assert enc.filter(F.col("userId").isNull() & F.col("postcode").isNotNull()).first()["value"].startswith('{"userId":null')


def test_alias_recovery(spark):
    # Made-up messages: one uses the documented alias, one an unrelated rename.
    msgs = ['{"user_id":7,"postcode":"SW19","webpage":"w","timestamp":1}',
            '{"user_id":7,"postCode":"SW19","webpage":"w","timestamp":1}', VALID]
    df = spark.createDataFrame([(0, i, None, bytearray(m.encode())) for i, m in enumerate(msgs)],
                               "kafka_partition int, kafka_offset bigint, ingest_ts timestamp, value binary")
    got = recover_aliased(parse_object(df)).collect()
    assert [(r["kafka_offset"], r["userId"], r["postCode"]) for r in got] == [(0, 7, "SW19")]


def test_alias_recovery_on_topic(spark, data_dir):
    """Recovered records are exactly the invalid ones that become valid once user_id is read as userId."""
    import json
    from clicktally.plans.topic import recover_aliased_events
    root = f"{data_dir}/sf0.01"
    got = {(r["kafka_partition"], r["kafka_offset"]): r["userId"] for r in recover_aliased_events(spark, root).collect()}
    topic_df = spark.read.parquet(f"{root}/pageview_topic.parquet").distinct()
    judged = {(r["kafka_partition"], r["kafka_offset"]): r for r in parse_messages(topic_df).collect()}
    assert got and all(judged[k]["reason"] == "unknown_field" for k in got)
    renamed = []
    for k, r in judged.items():
        if r["valid"] or r["value"] is None:
            continue
        try:
            obj = json.loads(bytes(r["value"]).decode("utf-8"))
        except ValueError:
            continue
        if isinstance(obj, dict) and "user_id" in obj and "userId" not in obj:
            obj["userId"] = obj.pop("user_id")
            renamed.append((k[0], k[1], None, bytearray(json.dumps(obj).encode())))
    rejudged = parse_messages(spark.createDataFrame(renamed, "kafka_partition int, kafka_offset bigint, "
                                                              "ingest_ts timestamp, value binary")).collect()
    want = {(r["kafka_partition"], r["kafka_offset"]): r["userId"] for r in rejudged if r["valid"]}
    assert got == want


def test_plain_messages_are_read_as_by_the_parser(spark):
    # Values made up for the test: usual ones, and ones at the edge of what the short way may take.
    numbers = ["0", "-0", "-7", "007", "+1", "1.0", "999999999", "2147483648", "999999999999999999", "9223372036854775808", '"5"', "null", "", "1 2"]
    texts = ['""', '" a "', '"é\U0001f600"', '"a\\u0041"', '"a\\"b"', '"}"', '"{,:"', '"a\tb"', '"\x7f"', '"' + "x" * 10_000 + '"', "12", "1.50", "true", "'a'"]
    forms = ['{{"userId":{},"postcode":{},"webpage":{},"timestamp":{}}}', '{{ "userId" : {} , "postcode" : {} , "webpage" : {} , "timestamp" : {} }}',
             ' {{"userId":{},"postcode":{},"webpage":{},"timestamp":{}}}\n', '{{"userId":{},"postcode":{},"webpage":{},"timestamp":{}}}}}',
             '{{"userId":{},"postcode":{},"webpage":{},"timestamp":{},}}']
    fields = [(n, '"a"', '"w"', "1") for n in numbers] + [("1", '"a"', '"w"', n) for n in numbers]
    fields += [("1", t, '"w"', "1") for t in texts] + [("1", '"a"', t, "1") for t in texts]
    rows = [(i, bytearray(text.encode())) for i, text in enumerate(form.format(*f) for form in forms for f in fields)]
    messages = spark.createDataFrame(rows, "id int, value binary")
    parsed = apply_contract(parse_object(messages), messages.columns)
    assert sorted(parse_messages(messages).collect()) == sorted(parsed.collect())
    assert parse_object(messages, plain=True).filter("_plain is not null").count() == 40  # 20 in each of the first two forms
