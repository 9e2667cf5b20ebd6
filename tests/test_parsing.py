"""Record bodies, feed envelopes, names and currency lines, with odd inputs made up here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerlake.functions import envelope as E
from ledgerlake.functions import json_fields as J
from ledgerlake.operators import bulk_load as B
from ledgerlake.operators import dimensions as D
from ledgerlake.operators import ledger as L
from tests.golden import raw_frame

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

BODIES = [
    (1, '{"value":10,"currencyExchangeRate":0.75}', None, 7.5),
    (2, '{"value":"10","currencyExchangeRate":"0.75"}', None, 7.5),
    (3, '{"value":10}', "no_rate", None),
    (4, "not json", "not_json", None),
    (5, '{"value":"abc","currencyExchangeRate":1}', "not_number", None),
    (6, '{"currencyExchangeRate":1}', "no_amount", None),
    (7, "[13.61,0.087]", "not_json", None),
    (8, "null", "not_json", None),
    (9, "", "not_json", None),
    (10, None, "not_json", None),
    (11, '{"value":4.26,"curr', "not_json", None),
    (12, '{"value":true,"currencyExchangeRate":1}', "not_number", None),
    (13, '{"value":"","currencyExchangeRate":1}', "not_number", None),
    (14, '{"value":"12,50","currencyExchangeRate":1}', "not_number", None),
    (15, '{"value":null,"currencyExchangeRate":1}', "not_number", None),
    (16, '{"value":"1e-3","currencyExchangeRate":1}', "not_number", None),
    (17, '{\n "value": 2.5e0, "note": "x", "currencyExchangeRate": 1e-3\n}', None, 0.0025),
    (18, '  {"currencyExchangeRate":"-1","value":"-4.5"}', None, 4.5),
    (19, '{"value":0.000037,"currencyExchangeRate":0.000037}', None, 0.000037 * 0.000037),
    (20, '{"value":1,"currencyExchangeRate":1}]{}', "not_json", None),
    (21, '{"value":1,"currencyExchangeRate":1}] x}', "not_json", None),
    (22, '{"value":1,"currencyExchangeRate":1},{}', "not_json", None),
    (23, '{"value":3,"currencyExchangeRate":2,"note":{"a":"}{"}}', None, 6.0),
    (24, '{"value":1000000000000,"currencyExchangeRate":0.0000004}', None, 400_000.0),
    (25, '{"value":"2","currencyExchangeRate":0.0000004}', None, 0.0000008),
]


def raw(spark, rows, key=5):
    return spark.createDataFrame(
        [(i, "Credits", T0, key, body) for i, body, _, _ in rows],
        "txn_id bigint, topic string, ts timestamp, key bigint, value string")


def test_reasons_and_amounts(spark):
    ev = raw(spark, BODIES)
    reasons = {r.txn_id: r.reason for r in L.quarantine_malformed(ev).collect()}
    assert reasons == {i: why for i, _, why, _ in BODIES if why}
    eur = {r.txn_id: r.eur for r in L.ledger_table(L.valid_events(ev)).collect()}
    for i, _, why, want in BODIES:
        if why is None:
            assert abs(eur[i] - want) < 1e-15, i


def test_missing_key_wins_over_everything(spark):
    ev = spark.createDataFrame([(1, "Payments", T0, None, "not json")],
                               "txn_id bigint, topic string, ts timestamp, key bigint, value string")
    assert [r.reason for r in L.quarantine_malformed(ev).collect()] == ["no_key"]


def test_manager_zero_and_names_kept(spark):
    body = '{"value":1,"currencyExchangeRate":1,"manager_id":0,"currencyName":"peso "}'
    ev = raw(spark, [(1, body, None, 1.0)])
    parsed = L.parse_transactions(ev).first()
    assert parsed.manager_id == 0 and parsed.currency_name == "peso " and parsed.valid
    assert L.valid_events(ev).first().manager_id is None


def test_copies_count_once(spark):
    ev = raw(spark, [BODIES[0], BODIES[0], BODIES[3], BODIES[3]])
    assert L.valid_events(ev).count() == 1
    assert L.quarantine_malformed(ev).count() == 1
    assert L.raw_records(ev).count() == 2


def test_feed_ids_payload_then_top_level(spark):
    rows = [(1, '{"payload":{"id":7},"id":9}'), (2, '{"payload":"{\\"id\\":7}"}'),
            (3, '{"payload":{"x":1},"id":9}'), (4, '{"id":9}'), (5, '{"x":1}'), (6, "junk")]
    feed = spark.createDataFrame([(o, T0, None, v) for o, v in rows],
                                 "feed_offset bigint, poll_ts timestamp, key bigint, value string")
    got = {r.feed_offset: r.id for r in D.extract_long_field(feed).collect()}
    assert got == {1: 7, 2: 7, 3: 9, 4: 9, 5: None, 6: None}


def test_feeds_are_not_parsed_again_by_filters(spark):
    feed = spark.range(5).selectExpr("id AS feed_offset", "timestamp_seconds(id) AS poll_ts", "string(id) AS value")
    for rows, key in ((D.client_snapshots(feed), "client_id"), (D.currency_snapshots(feed), "currency_id")):
        plan = rows.where(F.col(key) > 3)._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert "parseJson" in plan and not any("parseJson" in line for line in filters)


def test_first_and_latest_versions(spark):
    def env(i, name):
        return json.dumps({"schema": {}, "payload": {"id": i, "name": name, "manager_id": 1}})
    feed = spark.createDataFrame(
        [(1, T0, None, env(10, "Old")), (2, T0 + dt.timedelta(days=10), None, env(10, "New")),
         (3, T0 + dt.timedelta(days=20), None, env(10, "New"))],
        "feed_offset bigint, poll_ts timestamp, key bigint, value string")
    assert D.client_dimension(feed).first().name == "Old"
    snaps = D.client_snapshots(feed)
    assert D.changelog_latest(snaps, "client_id", ["name", "manager_id"]).first().name == "New"
    ren = D.client_renames(feed).first()
    assert (ren.first_name, ren.last_name, ren.changes) == ("Old", "New", 1)


def test_envelope_round_trip(spark):
    m = spark.createDataFrame([(1, "A b"), (2, None), (3, "  x\t")], "id bigint, name string")
    out = E.encode_envelope(m, key="id").collect()
    assert sorted(r.key for r in out) == [1, 3]
    for r in out:
        doc = json.loads(r.value)
        assert doc["schema"]["fields"] == [
            {"type": "int64", "optional": False, "field": "id"},
            {"type": "string", "optional": False, "field": "name"}]
        assert doc["payload"]["id"] == r.key
    back = {r.key: json.loads(r.value)["payload"]["name"] for r in out}
    assert back == {1: "A b", 3: "  x\t"}


def test_encode_transactions_round_trip(spark):
    ev = raw(spark, [BODIES[0], BODIES[1], BODIES[17]])
    enc = E.encode_transactions(L.valid_events(ev))
    again = enc.selectExpr("txn_id", "topic", "CAST(NULL AS timestamp) AS ts", "key", "value")
    a = {r.txn_id: (r.amount, r.exchange_rate, r.client_id) for r in
         L.parse_transactions(ev).collect()}
    b = {r.txn_id: (r.amount, r.exchange_rate, r.client_id) for r in
         L.parse_transactions(again).collect()}
    assert a == b
    doc = json.loads(enc.where("txn_id = 1").first().value)
    assert set(doc) == {"value", "currencyName", "currencyExchangeRate", "manager_id"}


def test_normalize_names(spark):
    rows = [(1, " \tAna  Lu\r\n"), (2, "   "), (3, None), (4, "\x00É\x1f")]
    req = spark.createDataFrame(rows, "request_id bigint, name string")
    got = {r.request_id: r.name for r in B.normalize_names(req).collect()}
    assert got == {1: "Ana  Lu", 2: "", 3: None, 4: "É"}
    twice = {r.request_id: r.name for r in B.normalize_names(B.normalize_names(req)).collect()}
    assert twice == got


def test_currency_lines(spark):
    rows = [(1, "yen, 0.5,x"), (2, "yen"), (3, "yen,abc"), (4, ""), (5, "a;0.5"),
            (6, "b,1e-3\r"), (7, "c,.25"), (8, "d,-0.5"), (9, "e,,1")]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    got = {r.line_no: (r.name, r.rate, r.status) for r in B.import_currency_lines(lines).collect()}
    assert got == {1: ("yen", 0.5, "valid"), 2: ("yen", None, "rejected"),
                   3: ("yen", None, "rejected"), 5: ("a;0.5", None, "rejected"),
                   6: ("b", 0.001, "valid"), 7: ("c", 0.25, "valid"), 8: ("d", -0.5, "valid"),
                   9: ("e", None, "rejected")}


def test_manager_requests(spark):
    stored = spark.createDataFrame([(1, "Rui"), (5, "Val")], "id bigint, name string")
    req = spark.createDataFrame([(1, "Rui"), (2, " Uma "), (3, "Uma"), (4, "uma"), (5, None), (6, "")],
                                "request_id bigint, name string")
    got = {r.request_id: (r.name, r.status, r.manager_id) for r in
           B.add_managers(stored, req).collect()}
    assert {k: v[1] for k, v in got.items()} == {1: "rejected", 2: "accepted", 3: "rejected",
                                                4: "accepted", 5: "rejected", 6: "accepted"}
    ids = [v[2] for v in got.values() if v[1] == "accepted"]
    assert len(set(ids)) == 3 and min(ids) > 5
    assert all(v[2] is None for v in got.values() if v[1] == "rejected")


def test_client_requests_unknown_manager_kept_null(spark):
    persons = spark.createDataFrame([(3, "C", 1)], "id bigint, name string, manager_id bigint")
    managers = spark.createDataFrame([(1, "Rui")], "id bigint, name string")
    req = spark.createDataFrame([(1, "N", 99), (2, "C", 1), (3, "O", None), (4, "O", 1)],
                                "request_id bigint, name string, manager_id bigint")
    got = {r.request_id: (r.status, r.manager_id) for r in
           B.add_clients(persons, managers, req).collect()}
    assert got == {1: ("accepted", None), 2: ("rejected", None), 3: ("rejected", None),
                   4: ("accepted", 1)}


def test_kafka_key_codec_round_trip(spark):
    from ledgerlake.sources.kafka import long_from_bytes, long_to_bytes
    df = spark.createDataFrame([(0,), (1,), (-1,), (2 ** 63 - 1,), (-(2 ** 63),), (None,)], "v bigint")
    back = df.select("v", long_from_bytes(long_to_bytes(df.v)).alias("w")).collect()
    assert all(r.v == r.w for r in back)
    raw = spark.createDataFrame([(bytes([0, 0, 0, 0, 0, 0, 1, 2]),)], "b binary")
    assert raw.select(long_from_bytes(raw.b).alias("k")).first().k == 258


def test_text_after_a_value_is_rejected(spark):
    from pyspark.sql import functions as F

    from ledgerlake.functions import json_fields as J
    from ledgerlake.functions import names as N

    bodies = [('{"value": 1}', True), (' {"value": 1}\n', True), ('{"value": 1} trailing', False),
              ('{"value": 1}{"value": 2}', False), ('{"value": 1},{"value": 2}', False), ("[1]", False)]
    df = spark.createDataFrame(bodies, "t string, ok boolean")
    got = df.select("t", "ok", J.json_object(F.col("t")).isNotNull().alias("got")).collect()
    assert [r["got"] for r in got] == [r["ok"] for r in got]
    line = spark.createDataFrame([("A \u0085", "0.5\u0085"), ("\tA ", "0.5")], "name string, rate string")
    out = line.select(N.trim_control(F.col("name")), N.is_rate_numeral(F.col("rate"))).collect()
    assert [tuple(r) for r in out] == [("A \u0085", False), ("A", True)]


def test_payment_records_give_all_payments(spark):
    raw = raw_frame(spark, copies=(4, 7))
    records = L.payment_records(raw)
    assert {r.topic for r in records.collect()} == {"Payments"}
    want = L.payments(L.valid_events(raw)).collect()
    assert sorted(map(str, L.valid_events(records).collect())) == sorted(map(str, want)) and len(want) == 3


# Bodies without white space, made up for the test, and whether they have just the usual members, once each.
COMPACT = [
    ('{"value":3.68,"currencyName":"euro","currencyExchangeRate":1.0,"manager_id":16}', True),
    ('{"manager_id":0,"currencyExchangeRate":"1.25","value":"-10.04","currencyName":"zł, oty"}', False),
    ('{"manager_id":0,"currencyExchangeRate":"1.25","value":"-10.04","currencyName":"zł oty"}', True),
    ('{"value":123456789012345678,"currencyName":"","currencyExchangeRate":99999.99999999999,"manager_id":-7}', True),
    ('{"value":3,"value":3,"currencyExchangeRate":1,"manager_id":1}', False),
    ('{"value":3"value":3,"currencyName":"euro","currencyExchangeRate":1,"manager_id":1}', False),
    ('{"value":3,"currencyName":"euro","currencyExchangeRate":1,"manager_id":1}}', False),
    ('{"value":3}"currencyName":"euro","currencyExchangeRate":1,"manager_id":1}', False),
    ('{"value":3,"currencyName":"euro","currencyExchangeRate":1,"manager_id":1,"x":2}', False),
    ('{"value":03,"currencyName":"euro","currencyExchangeRate":1,"manager_id":1}', False),
    ('{"value":3,"currencyName":"a\\"b","currencyExchangeRate":1,"manager_id":1}', False),
    ('{"value":3,"currencyName":"euro","currencyExchangeRate":1,"manager_id":"1"}', False),
    ('{"value":{"value":3,"currencyName":"euro","currencyExchangeRate":1,"manager_id":1}', False),
]


def test_compact_bodies_are_read_from_their_text(spark):
    bodies = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(COMPACT)], "i int, value string")
    written = {name: J.written_member(F.col("value"), name) for name in L._MEMBERS}
    found = bodies.select("i", J.is_compact_object(F.col("value"), written, L._MEMBERS)).collect()
    assert dict(map(tuple, found)) == {i: compact for i, (_, compact) in enumerate(COMPACT)}


def test_compact_bodies_give_what_the_parser_gives(spark):
    # A leading space leaves a body to the parser.
    compact, parsed = ([tuple(r) for r in L.typed_records(raw(spark, [(i, space + body, None, None) for i, (body, _) in enumerate(COMPACT)]))
                        .orderBy("txn_id").collect()] for space in ("", " "))
    assert compact == parsed


# Bodies made up for the test, and whether they hold just the usual members, written as usual.
FLAT = [
    ('{"value": 3.68, "currencyName": "zł, }oty", "currencyExchangeRate": "1.25", "manager_id": null}', True),
    ('{"manager_id":0,"currencyExchangeRate":9999.99999999999,"value":-123456789012345.1234565,"currencyName":"value"}', True),
    ('{"value":"+05.10","currencyName":"","currencyExchangeRate":-0.00,"manager_id":-999999999999999999}', True),
    ('{"value":1234567890123456,"currencyName":"euro","currencyExchangeRate":1,"manager_id":1}', False),
    ('{"value":3,"currencyName":"euro","currencyExchangeRate":99999.99999999999,"manager_id":1}', False),
    ('{"value":3,"currencyName":"euro","currencyExchangeRate":1,"manager_id":1.0}', False),
    ('{"value":3,"value":4,"currencyName":"euro","currencyExchangeRate":1}', False),
    ('{"value":3,"value":4,"currencyName":"euro","currencyExchangeRate":1,"manager_id":1}', False),
    ('{"value":1e-3,"currencyName":"euro","currencyExchangeRate":1,"manager_id":1}', False),
    ('{"value":3,"currencyName":"euro","currencyExchangeRate":1,"manager_id":1} ', False),
    ("{'value':3,'currencyName':'euro','currencyExchangeRate':1,'manager_id':1}", False),
    (None, False),
]


def test_flat_bodies_give_what_the_parser_gives(spark):
    bodies = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(FLAT)], "i int, value string")
    forms = {name: form for name, (form, _) in L._FLAT.items()}
    found = bodies.select("i", J.is_flat_object(F.col("value"), forms)).collect()
    assert dict(map(tuple, found)) == {i: flat for i, (_, flat) in enumerate(FLAT)}
    # A leading space leaves a body to the parser.
    read, parsed = ([tuple(r) for r in L.typed_records(raw(spark, [(i, body and space + body, None, None) for i, (body, _) in enumerate(FLAT)]))
                     .orderBy("txn_id").collect()] for space in ("", " "))
    assert read == parsed
