"""Compare strict JSON parsing with Python's parser. The malformed documents are synthetic."""

import json
import random
from functools import reduce
from operator import getitem

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.odd_feed import EDGE_CASE_PAYLOADS
from tests.support import make_bronze_df, payload, records, to_sorted_tuples, utc
from tickstrata.functions.json_text import (
    node_number,
    node_type,
    node_whole_number,
    read_members,
)
from tickstrata.monitoring.payloads import profile_payload_fields
from tickstrata.plans.messages import parse_messages
from tickstrata.sources.literal import literal_table

TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "float",
}
TYPE_NAMES[type(None)] = "null"
JSON_EDGE_CASES = [
    '{"data": {"asset": "a", "price_usd": NaN}}',
    '{"data": {"asset": "a",}}',
    '{"data": {"asset": "a", "price_usd": 01}}',
    '{"data": {"asset": "raw\ttab"}}',
    '{"data": {"asset": "a"}}, {"data": {}}',
    '{"data": {"asset": "a"}}]}',
    '{"data": {"asset": "a"}} // note',
    '{data: {"asset": "a"}}',
]


def parse_strict_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def generate_corrupt_payloads(count):
    rng = random.Random(1)
    for _ in range(count):
        text = payload()
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 1e-.x'])
                + text[pos + rng.choice([0, 1, 1, 6]) :]
            )
        yield text


def test_parse_messages_matches_strict_python_parser(spark):
    payloads = [*EDGE_CASE_PAYLOADS, *JSON_EDGE_CASES, *generate_corrupt_payloads(5000)]
    parsed_df = parse_messages(
        literal_table(spark, [[text] for text in payloads], "raw_payload string"),
        ["price_usd"],
    )
    for row in records(parsed_df):
        document = parse_strict_object(row["raw_payload"])
        has_data = document is not None and isinstance(document.get("data"), dict)
        data = document["data"] if has_data else {}
        asset, seconds, price = map(
            data.get, ("asset", "source_timestamp", "price_usd")
        )
        assert row == {
            "raw_payload": row["raw_payload"],
            "is_json": document is not None,
            "has_data": has_data,
            "asset": asset if type(asset) is str else None,
            "source_timestamp": (
                seconds if type(seconds) is int and 0 <= seconds <= 4102444800 else None
            ),
            "price_usd": price if type(price) in (int, float) else None,
        }


def read_quotes(spark, *payloads):
    raw_df = literal_table(
        spark, list(enumerate(payloads)), "number int, raw_payload string"
    )
    parsed_df = parse_messages(raw_df, ["price_aud", "price_usd"])
    return [
        row[1:]
        for row in to_sorted_tuples(
            parsed_df.select("number", "is_json", "asset", "price_aud", "price_usd")
        )
    ]


def test_rejects_payload_that_injects_end_of_document_marker(spark):
    text = '{"data":{"asset":"b","price_usd":5}}],"_end_of_document":true} junk'
    assert read_quotes(spark, text) == [(False, None, None, None)]


def test_number_over_1000_digits_does_not_affect_other_fields(spark):
    digits = "7" * 1200
    payloads = [
        f'{{"data":{{"asset":"{digits}","price_aud":{aud},"price_usd":5}}}}'
        for aud in (digits, f"0.{digits}")
    ]
    assert read_quotes(spark, *payloads, payloads[0][:-1]) == [
        (True, digits, float("inf"), 5),
        (True, digits, 7 / 9, 5),
        (False, None, None, None),
    ]


def test_colliding_field_paths_count_once_per_delivery(spark):
    payloads = ['{"a.b":1,"a":{"b":2}}'] * 2 + [
        '{"a.b":1,"a":{"b":true}}',
        '{"a":{"b":3}}',
    ]
    profile_df = profile_payload_fields(
        make_bronze_df(spark, *[("1", text, utc(2026, 3, 1)) for text in payloads])
    )
    expected = [("$.a", "object", 4), ("$.a.b", "boolean", 1), ("$.a.b", "integer", 4)]
    assert [row[:3] for row in to_sorted_tuples(profile_df)] == expected


def evaluate_on_members(spark, texts, node_fn):
    """Apply ``node_fn`` to each JSON object's members, asserting that nested and top-level results match."""

    def evaluate_at_path(documents, *path):
        nodes = reduce(getitem, path, read_members(F.col("text")))
        df = literal_table(spark, [[text] for text in documents], "text string")
        return [
            row[0]
            for row in df.select(
                F.transform_values(nodes, lambda _, node: node_fn(node))
            ).collect()
        ]

    nested = evaluate_at_path(
        [f'{{"it": {{}}, "it": {text}}}' for text in texts], "objects", "it"
    )
    assert (
        evaluate_at_path(
            [f'{{"it": 1, "it": {text}, "x": "{{}}"}}' for text in texts],
            "objects",
            "it",
        )
        == nested
    )
    top_level = evaluate_at_path(
        ['{"other": 1' + ("}" if text == "{}" else f", {text[1:]}") for text in texts],
        "others",
    )
    assert [
        {key: members[key] for key in members.keys() - {"other"}}
        for members in top_level
    ] == nested
    return nested


JSON_STRINGS = st.text('as:"\\{[ é1\n', max_size=4)
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_STRINGS
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(JSON_STRINGS, inner),
    max_leaves=4,
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.lists(st.tuples(JSON_STRINGS, JSON_VALUES), max_size=6), min_size=25)
)
def test_read_members_preserves_types_and_keeps_last_duplicate_key(spark, documents):
    members = [
        [f"{json.dumps(key)}: {json.dumps(value)}" for key, value in pairs]
        for pairs in documents
    ]
    texts = ["{" + ", ".join(entries) + "}" for entries in members]
    expected = [
        {key: TYPE_NAMES[type(value)] for key, value in pairs} for pairs in documents
    ]
    assert evaluate_on_members(spark, texts, node_type) == expected


def test_parses_long_strings_with_many_escapes(spark):
    text = json.dumps({"long": '"\\' * 100_000, "after": 1})
    assert evaluate_on_members(spark, [text], node_type) == [
        {"long": "string", "after": "integer"}
    ]


def test_parses_numbers_and_plain_decimal_strings(spark):
    text = '{"a": 1e3, "b": "-2.75", "c": "1e3", "d": "1\\n", "e": true, "f": 9007199254740993, "g": 1758933065.75}'
    (numbers,), (integers,) = evaluate_on_members(
        spark, [text], node_number
    ), evaluate_on_members(spark, [text], node_whole_number)
    assert numbers == dict(
        a=1000, b=-2.75, c=None, d=None, e=None, f=2.0**53, g=1758933065.75
    )
    assert integers == dict(
        a=1000, b=-2, c=None, d=None, e=None, f=9007199254740993, g=1758933065
    )
