"""Request parsing checked against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import os
import re

import pytest

from tallystream.plans import requests as rq
from tallystream.plans import requests_sql
from tests.compare import assert_same_rows

_HEX = re.compile(r"%([0-9A-Fa-f]{2})")


def _decode(raw: str):
    out = bytearray()
    i = 0
    while i < len(raw):
        ch = raw[i]
        if ch == "%":
            if not _HEX.match(raw, i):
                return None
            out.append(int(raw[i + 1 : i + 3], 16))
            i += 3
            continue
        out.extend(b" " if ch == "+" else ch.encode("utf-8"))
        i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return None


def brute_param(url: str, name: str):
    q_at, hash_at = url.find("?"), url.find("#")
    if q_at < 0 or (0 <= hash_at < q_at):
        return None
    query = url[q_at + 1 : hash_at if hash_at >= 0 else len(url)]
    for part in query.split("&"):
        key, eq, value = part.partition("=")
        if key == name:
            return _decode(value if eq else "")
    return None


def test_documented_examples(spark):
    # Made-up request targets covering each parsing rule.
    urls = [
        (1, "/?message=BDXIO+A1&telnumber=%2B000"),
        (2, "/?message=a&message=b&telnumber=001"),
        (3, "/?message=&telnumber=002"),
        (4, "/?telnumber=003"),
        (5, "/?message=%zz&telnumber=004"),
        (6, "/?message&telnumber=005"),
        (7, "/?message=a%26b&telnumber=007"),
        (8, "/?Message=x&telnumber=008#frag"),
        (9, "/?message=caf%C3%A9&telnumber=%FF"),
        (10, "/?message=x#&telnumber=010"),
    ]
    df = spark.createDataFrame(urls, "request_id long, url string")
    got = {r.request_id: (r.message, r.telnumber) for r in rq.request_params(df).collect()}
    assert got == {
        i: (brute_param(u, "message"), brute_param(u, "telnumber")) for i, u in urls
    }
    assert got[1] == ("BDXIO A1", "+000")
    assert got[6] == ("", "005")
    assert got[9] == ("café", None)


def test_params_match_brute_force(spark, data_dir):
    table_dir = os.path.join(data_dir, "sf0.01")
    df = rq.run_parse_request_params(spark, table_dir)
    raw = spark.read.parquet(f"{table_dir}/sms_requests.parquet").select("request_id", "url").collect()
    want = {r.request_id: (brute_param(r.url, "message"), brute_param(r.url, "telnumber")) for r in raw}
    got = {r.request_id: (r.message, r.telnumber) for r in df.collect()}
    assert got == want


def test_ingest_appends_and_sets_aside(spark, data_dir, tmp_path):
    table_dir = os.path.join(data_dir, "odd")
    requests = spark.read.parquet(f"{table_dir}/sms_requests.parquet")
    log = f"log_{os.getpid()}"
    rejects = f"rejects_{os.getpid()}"
    spark.createDataFrame([(1, "+1", "already there")], "date long, telnumber string, message string") \
        .write.parquet(str(tmp_path / "log"))
    spark.sql(f"CREATE TABLE {log} (date bigint, telnumber string, message string) "
              f"USING parquet LOCATION '{tmp_path / 'log'}'")
    rows = rq.ingest(requests, log, rejects, None, str(tmp_path / "rejects"))
    appended = rows.count()
    assert spark.table(log).count() == appended + 1
    assert spark.table(rejects).count() + appended == requests.count()
    assert spark.table(rejects).where("reason = ''").count() == 0


def _pairs(pairs):
    return ("obj", pairs)


def brute_fields(body):
    if body is None:
        return []
    try:
        doc = json.loads(body, object_pairs_hook=_pairs)
    except ValueError:
        return []
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return []
    last = dict(doc[1])
    return [(k, v) for k, v in last.items() if isinstance(v, str)]


def test_body_fields_match_brute_force(spark, data_dir):
    table_dir = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(f"{table_dir}/sms_requests.parquet").select("request_id", "body").collect()
    want = sorted((r.request_id, k, v) for r in raw for k, v in brute_fields(r.body))
    got = sorted(tuple(r) for r in rq.run_request_body_fields(spark, table_dir).collect())
    assert got == want


def test_body_counts(spark):
    # Made-up gateway bodies.
    bodies = [
        (1, '{"parts": "12"}'), (2, '{"parts": "-2"}'), (3, '{"parts": "x"}'),
        (4, '{"parts": ""}'), (5, '{"parts": " 7"}'), (6, '{"parts": "1.5"}'),
        (7, '{"parts": null}'), (8, '{"parts": 2}'), (9, '{"parts": true}'),
        (10, '{"other": 1}'), (11, '{bad'), (12, '{"parts": "1", "parts": "3"}'),
        (13, '{"parts": "99999999999999999999"}'), (14, None), (15, '{"Parts": "4"}'),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    got = {r.request_id: (r.parts_text, r.parts) for r in rq.body_counts(df).collect()}
    assert got == {
        1: ("12", 12), 2: ("-2", -2), 3: ("x", 0), 4: ("", 0), 5: (" 7", 0),
        6: ("1.5", 0), 7: (None, 0), 8: ("2", 2), 9: ("true", 0), 12: ("3", 3),
        13: ("99999999999999999999", 0),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retries_match_sql(spark, data_dir, folder):
    table_dir = os.path.join(data_dir, folder)
    assert_same_rows(rq.run_request_retries(spark, table_dir), requests_sql.REQUEST_RETRIES, table_dir)


def brute_parts(body):
    if body is None:
        return None
    try:
        doc = json.loads(body, object_pairs_hook=_pairs)
    except ValueError:
        return None
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return None
    value = dict(doc[1]).get("parts", KeyError)
    if value is KeyError:
        return None
    if value is None:
        text = None
    elif isinstance(value, str):
        text = value
    else:
        text = json.dumps(value, separators=(",", ":"))
    number = 0
    if text is not None and re.fullmatch(r"[+-]?[0-9]+", text):
        n = int(text)
        number = n if -(2**63) <= n < 2**63 else 0
    return text, number


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_body_counts_match_brute_force(spark, data_dir, folder):
    table_dir = os.path.join(data_dir, folder)
    raw = spark.read.parquet(f"{table_dir}/sms_requests.parquet").select("request_id", "body").collect()
    want = {r.request_id: brute_parts(r.body) for r in raw if brute_parts(r.body) is not None}
    got = {r.request_id: (r.parts_text, r.parts) for r in rq.run_coerce_body_counts(spark, table_dir).collect()}
    assert got == want
