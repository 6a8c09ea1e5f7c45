"""Payload typing against json.loads on generated payloads, including odd ones (all made up)."""

import json
import random

from seqroll.functions import payload as P
from tests import bruteforce as brute

ODD_VALUES = [0, 7, -5, 2 ** 31 - 1, 2 ** 31, -(2 ** 31), -(2 ** 31) - 1, 10 ** 20, 1.5, 2.0, 1e3, True, False,
              None, "7", "007", "-5", "x7", "", " 7", "7 ", "７", "1.5", "2147483647", "2147483648",
              "0" * 40 + "1", [1], {"a": 1}]
ODD_TEXTS = ["linkedin", "", " LinkedIn ", "ｌｉｎｋｅｄｉｎ", "tab\there",
             'quote"d', "é", "\U0001f600", 5, None, True]


def payloads(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        fields = []
        if rng.random() < 0.85:
            fields.append(("user_id", rng.choice(ODD_VALUES)))
        if rng.random() < 0.8:
            fields.append(("source", rng.choice(ODD_TEXTS)))
        if rng.random() < 0.5:
            fields.append(("name", rng.choice(ODD_TEXTS)))
        if rng.random() < 0.1:
            fields.append(("user_id", rng.choice(ODD_VALUES)))     # a repeated key
        rng.shuffle(fields)
        text = "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in fields) + "}"
        if rng.random() < 0.05:
            text = text[: rng.randrange(1, len(text))]                 # truncated
        out.append(text)
    return out


def test_payload_fields_match_json_loads(spark):
    texts = payloads(3, 600)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, data string")
    p = P.parse_payload("data")
    got = (df.select("id", P.json_ok("data", p).alias("ok"), P.user_id_value(p["user_id"]).alias("uid"),
                     P.user_id_state(p["user_id"]).alias("state"), P.text_value(p["source"]).alias("source"),
                     P.is_absent(p["source"]).alias("no_source"))
           .orderBy("id").collect())
    for row, text in zip(got, texts):
        ok, obj = brute.parse(text)
        assert row["ok"] == ok, text
        if not ok:
            continue
        uid = brute.field(obj, "user_id")
        assert row["uid"] == brute.uid_value(uid), text
        assert row["state"] == brute.uid_state(uid), text
        src = brute.field(obj, "source")
        assert row["source"] == brute.text(src), text
        assert row["no_source"] == (src is brute.MISSING or src is None), text
    assert sum(1 for r in got if r["state"] == "bad") > 50 and sum(1 for r in got if not r["ok"]) > 5


def test_only_whole_strict_json_is_valid(spark):
    # Made-up payloads, most of them malformed on purpose.
    good = ['{"user_id": 1}', ' {"user_id": 1} \n', "{}", "[1]", "5", '"x"', "null", '{"user_id": 1, "user_id": 2}']
    bad = ["", " ", "{'user_id': 1}", '{"user_id": NaN}', '{"user_id": 1} x', '{"user_id": 1}{}', '{"user_id": 1},{}', '{"user_id": 1}]',
           '{"user_id": 1', "NaN", "1 2", None]
    df = spark.createDataFrame(list(enumerate(good + bad)), "id long, data string")
    p = P.parse_payload("data")
    rows = df.select("id", "data", P.json_ok("data", p).alias("ok"), P.user_id_value(p["user_id"]).alias("uid")).orderBy("id").collect()
    assert [r["data"] for r in rows if r["ok"]] == good
    assert [r["uid"] for r in rows][:8] == [1, 1, None, None, None, None, None, 2]
