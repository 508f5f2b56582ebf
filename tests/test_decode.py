"""Tests for payload decoding, validation and reshaping. The corrupt payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.sources.tables import read_table
from spokeflow.telemetry.audits import profile_schema_drift
from spokeflow.telemetry.decode import (
    is_accepted,
    decode_documents,
    decode_for_fanout,
    decode_reports,
    decode_typed_reports,
)
from spokeflow.telemetry.denylist import DENYLISTED_KEYS, strip_keys
from spokeflow.telemetry.repair import decode_leniently
from spokeflow.telemetry.reshape import (
    RECORD_COLUMNS,
    as_records,
    parse_record_messages,
    record_messages,
    stage_messages,
)
from tests.builders import make_messages, make_payload, records

VALID_PAYLOAD = make_payload()
MALFORMED_JSON_ERRORS = ("malformed_json", "malformed_json")

DECODE_CASES = {
    "unknown keys": (make_payload(extra={"a": [1]}), (None, None)),
    "a third coordinate": (
        make_payload(geometry={"coordinates": [-3, 40, 650]}),
        (None, None),
    ),
    "out of range": (
        make_payload(porcBattery=150, geometry={"coordinates": [200, 95]}),
        (None, None),
    ),
    "a fractional battery": (make_payload(porcBattery=87.9), (None, None)),
    "a numeric bike": (make_payload(DeviceName=42), (None, None)),
    "an empty address": (make_payload(Address=""), (None, None)),
    "an address that looks like JSON": (
        make_payload(Address='{"street":1}'),
        (None, None),
    ),
    "an hour that the zone skips": (
        make_payload(datePosition="2024-03-31T02:30:00"),
        (None, None),
    ),
    "white space around it": (f" \n{VALID_PAYLOAD}\t", (None, None)),
    "a repeated key, last one good": (
        '{"porcBattery":"x",' + VALID_PAYLOAD[1:],
        (None, None),
    ),
    "keys of the frame": (make_payload(seal=1, unparsed="x", body=None), (None, None)),
    "no station flag": (
        make_payload(without="bike_in_station"),
        ("bike_in_station",) * 2,
    ),
    "a boolean flag": (make_payload(bike_in_station=True), ("bike_in_station",) * 2),
    "a null bike": (make_payload(DeviceName=None), ("DeviceName",) * 2),
    "a boolean bike": (make_payload(DeviceName=True), ("DeviceName",) * 2),
    "a quoted battery": (make_payload(porcBattery="87"), ("porcBattery",) * 2),
    "a quoted NaN": (make_payload(porcBattery="NaN"), ("porcBattery",) * 2),
    "a battery beyond int": (
        make_payload(porcBattery=3_000_000_000),
        ("porcBattery",) * 2,
    ),
    "a repeated key, last one bad": (
        VALID_PAYLOAD[:-1] + ',"porcBattery":"x"}',
        ("porcBattery",) * 2,
    ),
    "one coordinate": (
        make_payload(geometry={"coordinates": [-3.7]}),
        ("coordinates",) * 2,
    ),
    "quoted coordinates": (
        make_payload(geometry={"coordinates": ["-3.7", "40.4"]}),
        ("coordinates",) * 2,
    ),
    "a null third coordinate": (
        make_payload(geometry={"coordinates": [1, 2, None]}),
        ("coordinates",) * 2,
    ),
    "an infinite coordinate": (
        VALID_PAYLOAD.replace("40.4168", "1e999"),
        ("coordinates",) * 2,
    ),
    "no geometry": (make_payload(without="geometry"), ("coordinates",) * 2),
    "an object for an address": (
        make_payload(Address={"street": "x"}),
        ("Address",) * 2,
    ),
    "a key in the wrong case": (
        make_payload(without="Address", address="x"),
        ("Address",) * 2,
    ),
    "no position time": (make_payload(without="datePosition"), ("datePosition",) * 2),
    "no update time": (make_payload(without="lastUpdate"), ("lastUpdate",) * 2),
    "a zone suffix": (
        make_payload(datePosition="2024-01-15T10:30:00Z"),
        (None, "datePosition_format"),
    ),
    "30 February": (
        make_payload(datePosition="2023-02-30T10:30:00"),
        (None, "datePosition_format"),
    ),
    "hour 24": (
        make_payload(datePosition="2023-02-20T24:00:00"),
        (None, "datePosition_format"),
    ),
    "a trailing line feed": (
        make_payload(datePosition="2024-01-15T10:30:00\n"),
        (None, "datePosition_format"),
    ),
    "three fraction digits": (
        make_payload(lastUpdate="2024-01-15T10:30:05.123"),
        (None, "lastUpdate_format"),
    ),
    "no fraction": (
        make_payload(lastUpdate="2024-01-15T10:30:05"),
        (None, "lastUpdate_format"),
    ),
    "cut off": (VALID_PAYLOAD[:40], MALFORMED_JSON_ERRORS),
    "an array of reports": (f"[{VALID_PAYLOAD}]", MALFORMED_JSON_ERRORS),
    "two reports": (VALID_PAYLOAD + VALID_PAYLOAD, MALFORMED_JSON_ERRORS),
    "text after it": (VALID_PAYLOAD + " ok", MALFORMED_JSON_ERRORS),
    "a forged frame": (VALID_PAYLOAD + ',"seal":1}', MALFORMED_JSON_ERRORS),
    "single quotes": (VALID_PAYLOAD.replace('"', "'"), MALFORMED_JSON_ERRORS),
    "a trailing comma": (VALID_PAYLOAD[:-1] + ",}", MALFORMED_JSON_ERRORS),
    "a bare NaN in an ignored key": (
        VALID_PAYLOAD[:-1] + ',"x":NaN}',
        MALFORMED_JSON_ERRORS,
    ),
    "a raw tab in an ignored key": (
        VALID_PAYLOAD[:-1] + ',"x":"\t"}',
        MALFORMED_JSON_ERRORS,
    ),
    "an error object": ('{"code":97}', MALFORMED_JSON_ERRORS),
    "JSON null": ("null", MALFORMED_JSON_ERRORS),
    "empty": ("", MALFORMED_JSON_ERRORS),
    "no payload": (None, MALFORMED_JSON_ERRORS),
}


@pytest.fixture(scope="module")
def decoded(spark):
    decoded_df = decode_for_fanout(
        make_messages(spark, [payload for payload, _ in DECODE_CASES.values()])
    )
    return dict(zip(DECODE_CASES, records(decoded_df.orderBy("msg_offset"))))


@pytest.mark.parametrize("case", DECODE_CASES)
def test_reject_reasons_for_stage_and_typed_paths(decoded, case):
    assert (
        decoded[case]["stage_reason"],
        decoded[case]["reject_reason"],
    ) == DECODE_CASES[case][1]


def test_values_are_cast_without_rounding_or_timezone_shift(decoded):
    assert decoded["a fractional battery"]["battery"] == 87
    assert decoded["a numeric bike"]["bike_num"] == "42"
    assert decoded["an address that looks like JSON"]["address"] == '{"street":1}'
    assert decoded["an hour that the zone skips"]["position_time"] == datetime(
        2024, 3, 31, 2, 30
    )


def test_number_to_string_cast_is_consistent_across_parse_paths(spark):
    numbers = [42, 42.0, -1.5, 2147483647.5, 10**25]
    payloads = [
        make_payload(DeviceName=n, Address=address)
        for n in numbers
        for address in ("plain", "[doubt]")
    ]
    bikes = [
        row["bike_num"]
        for row in records(
            decode_reports(make_messages(spark, payloads)).orderBy("msg_offset")
        )
    ]
    assert bikes[::2] == bikes[1::2] == [str(n) for n in numbers]


def test_stage_document_serialization(spark):
    (message,) = records(
        stage_messages(decode_reports(make_messages(spark, [VALID_PAYLOAD])))
    )
    assert message["msg_key"] is None
    assert message["msg_value"] == (
        '{"bikeNum":"000042","battery":87,"location":{"lat":40.4168,"lon":-3.7038},'
        '"coordX":-3.7038,"coordY":40.4168,"address":"Calle del Álamo  1  Town",'
        '"datePosition":"2024-01-15T10:30:00","lastUpdate":"2024-01-15T10:30:05.123456"}'
    )


def test_typed_record_serialization(spark):
    (message,) = records(
        record_messages(decode_typed_reports(make_messages(spark, [VALID_PAYLOAD])))
    )
    assert message["msg_key"] == "000042"
    assert message["msg_value"] == (
        '{"bikeInStation":0,"bikeNum":"000042","battery":87,"coordX":-3.7038,"coordY":40.4168,'
        '"address":"Calle del Álamo, 1, Town",'
        '"datePosition":"2024-01-15T10:30:00.000000","lastUpdate":"2024-01-15T10:30:05.123456"}'
    )


def test_document_type_mismatch_nulls_only_the_affected_field(spark):
    payload = '{"bikeNum":7,"battery":"9","location":{"lat":"x","lon":2},"coordX":2,"address":12,"datePosition":"12"}'
    (document,) = records(decode_documents(make_messages(spark, [payload])))
    assert [
        document[name] for name in ("bike_num", "battery", "address", "reject_reason")
    ] == [None] * 4
    assert (document["location"], document["coord_x"], document["date_position"]) == (
        {"lat": None, "lon": 2},
        2,
        "12",
    )


def test_lenient_decoder_repairs_only_formatting_errors(spark):
    repairable = [
        make_payload(without="DeviceName", devicename="7"),
        make_payload(porcBattery="-12.5", geometry={"coordinates": ["-3.7", 40]}),
        make_payload(
            datePosition="2024-01-15 10:30:00.9Z", lastUpdate="2024-01-15T10:30:05.12"
        ),
    ]
    unrepairable = [
        make_payload(without="DeviceName", devicename="7", DEVICENAME="8"),
        make_payload(DeviceName=None, devicename="7"),
        make_payload(porcBattery="1e2"),
        make_payload(lastUpdate="2024-01-15T10:30:05+01:00"),
        make_payload(datePosition="2024-02-30 10:30:00"),
    ]
    repaired_df = decode_leniently(
        make_messages(spark, repairable + unrepairable)
    ).filter(is_accepted())
    key_case_row, quoted_row, timestamp_row = records(
        as_records(repaired_df).orderBy("msg_offset")
    )
    assert (key_case_row["bike_num"], quoted_row["battery"], quoted_row["coord_x"]) == (
        "7",
        -12,
        -3.7,
    )
    assert timestamp_row["date_position"] == datetime(2024, 1, 15, 10, 30)
    assert timestamp_row["last_update"] == datetime(2024, 1, 15, 10, 30, 5, 120_000)


def test_schema_drift_counts_duplicate_key_once(spark):
    drift = records(
        profile_schema_drift(
            make_messages(spark, ['{"a":1,"a":"x","$":null}', "{}", "oops", "[]"])
        )
    )
    actual = {
        (row["field"], row["json_type"]): (row["messages"], row["share"])
        for row in drift
    }
    assert actual == {
        ("a", "string"): (1, 0.25),
        ("$", "null"): (1, 0.25),
        ("$", "malformed"): (2, 0.5),
    }


coordinates = st.floats(allow_nan=False, allow_infinity=False)
typed_records = st.tuples(
    st.integers(-(2**31), 2**31 - 1),
    st.text(),
    st.integers(-5, 300),
    coordinates,
    coordinates,
    st.text(),
    st.datetimes(),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(typed_records, min_size=30, max_size=40))
def test_typed_records_round_trip_through_serialization(spark, rows):
    payloads = [
        make_payload(
            bike_in_station=in_station,
            DeviceName=bike,
            porcBattery=battery,
            geometry={"coordinates": [lon, lat]},
            Address=address,
            datePosition=timestamp.isoformat(timespec="seconds"),
            lastUpdate=timestamp.isoformat(timespec="microseconds"),
        )
        for in_station, bike, battery, lon, lat, address, timestamp in rows
    ]
    published_df = record_messages(
        decode_typed_reports(make_messages(spark, payloads)).filter(is_accepted())
    )
    actual = records(
        parse_record_messages(published_df)
        .orderBy("msg_offset")
        .select(*RECORD_COLUMNS)
    )
    assert [tuple(row.values()) for row in actual] == [
        (*row[:6], row[6].replace(microsecond=0), row[6]) for row in rows
    ]


def remove_unwanted_keys(value) -> tuple[object, int]:
    """Recursively remove denylisted keys from parsed JSON and return the result with the number of keys removed."""
    if isinstance(value, list):
        parts = [remove_unwanted_keys(item) for item in value]
        return [item for item, _ in parts], sum(count for _, count in parts)
    if not isinstance(value, dict):
        return value, 0
    parts = {
        key: remove_unwanted_keys(item)
        for key, item in value.items()
        if key not in DENYLISTED_KEYS
    }
    return {key: item for key, (item, _) in parts.items()}, len(value) - len(
        parts
    ) + sum(n for _, n in parts.values())


def assert_keys_removed(messages_df) -> None:
    expected = {}
    for row in records(messages_df):
        try:
            parsed = json.loads(row["msg_value"])
        except (TypeError, ValueError):
            continue
        if isinstance(parsed, dict):
            document, removed_count = remove_unwanted_keys(parsed)
            expected[row["msg_partition"], row["msg_offset"]] = (
                document,
                ",".join(sorted(document)),
                removed_count,
            )
    assert expected == {
        (row["msg_partition"], row["msg_offset"]): (
            json.loads(row["document"]),
            row["kept_keys"],
            row["removed"],
        )
        for row in records(strip_keys(messages_df))
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_denylist_strips_keys_from_raw_messages(spark, request, tables):
    assert_keys_removed(
        read_table(spark, request.getfixturevalue(tables), "raw_messages")
    )


keys = st.sampled_from([*DENYLISTED_KEYS, "speed", '"Speed":', "\\", "é", "", "a,b"])
values = st.recursive(
    st.none() | st.booleans() | st.integers() | coordinates | keys,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(keys, children, max_size=4),
    max_leaves=8,
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dictionaries(keys, values, max_size=5), min_size=15, max_size=25))
def test_denylist_handles_nesting_whitespace_and_unicode_escapes(spark, documents):
    compact = [json.dumps(document, separators=(",", ":")) for document in documents]
    pretty = [
        json.dumps(document, indent=1, separators=(" , ", " : "))
        for document in documents
    ]
    assert_keys_removed(
        make_messages(
            spark,
            compact + pretty + [text.replace("Sp", "\\u0053p") for text in compact],
        )
    )


def test_denylist_preserves_remaining_payload_verbatim(spark):
    cases = {
        '{"Speed":1,"Batery":null, "a":1.50}': ('{ "a":1.50}', 2),
        '{"a":[{"qrcode":"x,\\"}"}],"b":"Speed"}': ('{"a":[{}],"b":"Speed"}', 1),
        '{"x\\"Speed":1e3,"Speed":-2e-3}': ('{"x\\"Speed":1e3}', 1),
        '{"Speed":{"Batery":1},"a":0}': ('{"a":0}', 1),
    }
    actual_df = (
        strip_keys(make_messages(spark, list(cases)))
        .orderBy("msg_offset")
        .select("document", "removed")
    )
    assert [tuple(row) for row in actual_df.collect()] == list(cases.values())


def test_denylist_handles_deeply_nested_and_large_payloads(spark):
    nested = '{"Speed":1,"a":{"qrcode":' + "[" * 400 + '"]"' + "]" * 400 + ',"b":2}}'
    large = json.dumps(
        {
            "text": 'x,"Speed":{' * 20_000,
            "list": [{"Speed": [{}], "n": [n]} for n in range(2000)],
        }
    )
    assert_keys_removed(make_messages(spark, [nested, large]))


def test_denylist_matches_custom_keys_regardless_of_escaping(spark):
    denylist = [":", ",", "", "a/b", 'q"\n', "é😀", ".*"]
    retained_fields = {"a,": ":{", "b": [",", ":"], "x": "é😀"}
    document = dict.fromkeys(denylist, [1]) | retained_fields
    payloads = [
        json.dumps(document, ensure_ascii=ensure_ascii, separators=",:")
        for ensure_ascii in (True, False)
    ]
    payloads.append(payloads[0].replace("/", "\\/").replace("00e9", "00E9"))
    actual = strip_keys(make_messages(spark, payloads), denylist).collect()
    assert [(json.loads(row.document), row.removed) for row in actual] == [
        (retained_fields, len(denylist))
    ] * 3
    assert sorted(
        row.document for row in strip_keys(make_messages(spark, payloads), []).collect()
    ) == sorted(payloads)


def test_numeric_literal_in_string_field_is_normalized(spark):
    cases = {
        "42": "42",
        "42.0": "42.0",
        "1.50": "1.5",
        "1e3": "1000.0",
        "-0.25": "-0.25",
    }
    payloads = [
        make_payload(DeviceName="?").replace('"?"', literal) for literal in cases
    ]
    actual_df = (
        decode_reports(make_messages(spark, payloads))
        .orderBy("msg_offset")
        .select("bike_num")
    )
    assert [row.bike_num for row in actual_df.collect()] == list(cases.values())
