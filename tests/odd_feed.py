"""Edge-case rows for every dataset. All rows, including the malformed payloads, are synthetic test data."""

import itertools
import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import DATASETS, payload, tick, utc

EDGE_CASE_NAMES = [
    "",
    " ",
    " Padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
    "\\N",
    "null",
    "back\\",
]
EDGE_CASE_NAMES += ["é🚀", "￮"]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    0.0,
    -0.0,
    -3.0,
    1e-12,
    500000.0,
    500000.1,
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "17",
    '"text"',
    '{"data": 5}',
    '{"data": {}}',
    '{"data": null, "a.b": {"": true}}',
    '{"a.b": 1, "a": {"b": 2}}',
    payload() + '],"_end_of_document":true} junk',
    payload(" BitCoin ", aud="1.5e2", usd="0100", seconds=1772111752999),
    payload(aud=" 150", seconds=-0.5),
    f"[{payload()}]",
    payload()[:-1],
    payload() + " trailing",
    payload() + payload(),
    payload().replace('"', "'"),
    f"\n {payload()}\n",
    payload(asset=7),
    payload(asset="7"),
    payload(asset=-1.5e300),
    payload(asset=True),
    payload(asset="true"),
    payload(asset={"name": "bitcoin"}),
    payload(asset='{"name":"bitcoin"}'),
    payload(aud="150.0", usd=True),
    payload(aud="NaN", usd=[1]),
    payload(aud=0, usd=500000),
    payload(aud=-1, usd=500001),
    payload(seconds="1772111752"),
    payload(seconds=1772111752.0),
    payload(seconds=-1),
    payload(seconds=0),
    payload(seconds=4102444801),
    payload(environment="PRD"),
    payload(environment=3),
    payload(environment="test").replace("test", "t\\u0065st"),
    payload(price_eur=90, volume_eur=9.5),
    payload(price_eur="90"),
    payload().replace("asset", "Asset"),
    payload().replace("+00:00", ""),
    payload().replace("2026-02-26T13:16:00+00:00", "2026-02-27T00:16:00.5+11:00"),
    '{"smoke_test": true, "id": "probe", "timestamp": 1773964800.25}',
    '{"smoke\\u005ftest": true, "id": 5, "timestamp": "soon"}',
    '{"smoke_test": "true", "id": "no probe"}',
]


def write_empty_feed(sample_dir, folder):
    for name in (*DATASETS, "tick_history"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_feed(sample_dir, folder):
    rng = random.Random(7)
    generators = dict(
        zip(
            DATASETS,
            (
                _generate_responses,
                _generate_topic_messages,
                _generate_bronze_messages,
                _generate_ticks,
                _listed,
                _generate_events,
            ),
            strict=True,
        )
    )
    for name, generate_rows in generators.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.schema.names, row)) for row in generate_rows(rng)],
            sample.schema,
        )
        table = pa.concat_tables([sample, edge_cases])
        shuffled = table.take(rng.sample(range(len(table)), len(table)))
        pq.write_table(shuffled, folder / f"{name}.parquet", row_group_size=1000)
    return str(folder)


def _listed(chance):
    names = ["padded", "walk", "edges", *(f"chain-{i}" for i in range(8))]
    return [(name, EDGE_CASE_NAMES[i]) for i, name in enumerate(names)]


def _generate_ticks(chance):
    id_counter = itertools.count(5)

    def generate_message_ticks(
        asset, event_time, price, volume=1.0, currencies=("AUD", "USD"), fx_rate=1.5
    ):
        message_id = chance.choice(["", "x", "é"]) + str(next(id_counter))
        lag = timedelta(hours=chance.choice([-9, -9, -8, 70]))
        ingested_at = utc(*max(event_time, datetime(2026, 1, 1)).timetuple()[:4]) + lag
        for currency in currencies:
            quoted_price = price * fx_rate if price and currency == "AUD" else price
            yield tick(
                message_id,
                event_time,
                quoted_price,
                asset,
                currency,
                volume,
                min(ingested_at, utc(2026, 3, 7)),
            )

    # Random walk with tied timestamps, repeated prices and spikes, spanning the DST gap in the test session's time zone.
    event_time, price = datetime(2026, 3, 7, 22), 100.0
    for _ in range(300):
        event_time += timedelta(
            microseconds=chance.choice([0, 0, 1, 999_999, 60e6, 300e6, 600e6])
        )
        price *= chance.choice([1, 1, 1.004, 0.996, 1.06, 0.94])
        spiked_price = price * chance.choice([1] * 20 + [3, 9, 40, 0.2])
        volume = chance.choice([5.0, 7.0, *EDGE_CASE_NUMBERS])
        yield from generate_message_ticks(
            "walk", event_time, spiked_price, volume, fx_rate=chance.uniform(1.48, 1.52)
        )
    for _ in range(120):
        yield from generate_message_ticks(
            "stuck",
            datetime(2026, 2, 9, 23, 59, 59),
            chance.choice([1.0, 1.0, 1.0, 1.02]),
        )
    for step in range(150):
        yield from generate_message_ticks(
            "drift", datetime(2026, 2, 1) + timedelta(minutes=step), 1.001**step
        )

    # Ticks that lag the benchmark asset by exactly one hour or one day, and by a microsecond more or less.
    event_time = datetime(1969, 12, 30, 22)
    for hours, microseconds in itertools.product((1, 24, 1, 24), (0, 1, -1)):
        yield from generate_message_ticks("bitcoin", event_time, chance.uniform(5, 6))
        event_time += timedelta(hours=hours, microseconds=microseconds)
        yield from generate_message_ticks(
            "edges", event_time, chance.uniform(1, 2), currencies=("AUD", "USD", "EUR")
        )

    # Adjacent assets in the chain are strongly correlated but its endpoints are not; two series have constant returns.
    prices = [10.0] * 8
    for day in range(60):
        event_time = datetime(2026, 1, 1, 12) + timedelta(days=day)
        market_factors = complex(chance.gauss(0, 0.03), chance.gauss(0, 0.03))
        for position, name in enumerate((5, 2, 7, 0, 4, 6, 1, 3)):
            prices[position] *= math.exp((market_factors * 1j ** (position / 4)).real)
            if chance.random() < 0.95:
                yield from generate_message_ticks(
                    f"chain-{name}",
                    event_time,
                    prices[position],
                    10.0**position,
                    ["USD"],
                )
        yield from generate_message_ticks("pegged", event_time, 1.0, currencies=["USD"])
        yield from generate_message_ticks(
            "doubling", event_time, 1e-13 * 2**day, currencies=["USD"]
        )

    for name, edge_case_price in itertools.product(
        [None, *EDGE_CASE_NAMES], [2.5, *EDGE_CASE_NUMBERS]
    ):
        yield from generate_message_ticks(
            name,
            datetime(2026, 2, chance.choice([1, 8, 9])),
            edge_case_price,
            chance.choice(EDGE_CASE_NUMBERS),
        )
    yield tick("timeless", None, 4.0)


def _generate_bronze_messages(chance):
    for i, raw_payload in enumerate(
        EDGE_CASE_PAYLOADS + [payload(name) for name in EDGE_CASE_NAMES]
    ):
        ingested_at = utc(2026, 3, 20) + timedelta(minutes=15 * i)
        yield f"odd{i}", raw_payload, ingested_at - timedelta(
            seconds=chance.choice([0, 60, 3600, 3600.5, -90, 3e6])
        ), ingested_at
    for i in range(60):
        # Corrections with event times around the end of daylight saving time.
        seconds = int(utc(2026, 4, 4, 15).timestamp()) + chance.choice(
            [-90000, 0, 1800, 3600, 5400, 90000]
        )
        ingested_at = utc(2026, 4, 3, 15) + timedelta(hours=2 * i)
        raw_payload = payload(
            chance.choice(["bitcoin", "walk"]), usd=i, seconds=seconds
        )
        delivery = f"fix{i % 17}", raw_payload, ingested_at, ingested_at
        yield from [delivery] * chance.choice([1, 1, 3])
    for raw_payload, day in ((payload(), 10), (None, 11), ("", 12)):
        yield "blanked", raw_payload, utc(2026, 3, 9), utc(2026, 3, day)
    yield "timeless", payload(), utc(2026, 3, 1), utc(2026, 3, 1)


def _generate_topic_messages(chance):
    publish_time_ms = int(utc(2026, 4, 6, 23).timestamp()) * 1000
    encoded_payloads = [
        raw_payload if raw_payload is None else raw_payload.encode()
        for raw_payload in EDGE_CASE_PAYLOADS
    ]
    for i, raw_payload in enumerate(
        [
            *encoded_payloads,
            b"\xff\xfe",
            payload("caf?").encode().replace(b"?", b"\xe9"),
        ]
    ):
        yield from [(f"odd{2 * i}", raw_payload, publish_time_ms)] * chance.choice(
            [1, 2]
        )
    for i in range(40):
        publish_time_ms += chance.choice([0, 1000, 300_000, 300_001])
        raw_payload = payload(
            "édges",
            usd=i + 1,
            seconds=publish_time_ms // 1000 - chance.choice([0, 3600, 3601]),
        )
        yield from [(str(i), raw_payload.encode(), publish_time_ms)] * chance.choice(
            [1, 4]
        )
    yield from [
        ("last", payload("édges", aud="n/a").encode(), publish_time_ms + 10**10)
    ] * 8


def _generate_responses(chance):
    def make_entry(**overrides):
        defaults = {
            "aud": 1.5,
            "aud_24h_vol": 15,
            "usd": 1e-7,
            "usd_24h_vol": 10.5,
            "last_updated_at": 1759593600,
        }
        return json.dumps({**defaults, **overrides})

    entries = [
        make_entry(),
        make_entry(usd="12.50", last_updated_at="1759593599.9"),
        make_entry(usd="1e5"),
        make_entry(usd=""),
        make_entry(usd="9" * 400),
        make_entry().replace("1.5", "1e999"),
        make_entry(note={"usd": "ignored"}, other=[1]),
        make_entry(usd=" 1"),
        make_entry(usd="NaN"),
        make_entry(usd=True, USD=3, usdt=4, eur="-2", eur_24h_vol="n/a"),
        make_entry(last_updated_at=1759593600.75),
        make_entry(last_updated_at=-5.5),
        make_entry(last_updated_at=1759593600000),
        json.dumps(make_entry()),
        "{}",
        "null",
        "[1]",
    ]
    bodies = [
        f'{{"a": {entry}, "b": {make_entry(usd=i + 1)}}}'
        for i, entry in enumerate(entries)
    ]
    bodies += [
        f'{{"a": {make_entry()}, "b": {{}}, "a": {{}}, "b": {make_entry(aud=9)}}}'
    ]
    bodies += [f'{{"a": {make_entry()}}} x', "{}", "[]", None]
    bodies += [f"{{{json.dumps(name)}: {make_entry()}}}" for name in EDGE_CASE_NAMES]
    for i, body in enumerate(bodies):
        requested_assets = chance.choice(
            ["a,b", "a,b", "a,a,,b, a", "null,c", "", None]
        )
        status = 200 if i < len(bodies) - 2 else chance.choice([None, 503])
        polled_at = utc(2025, 10, 4, 23, 59, 59, i)
        yield 999_990 + i, polled_at, chance.choice(
            ["prd", None]
        ), requested_assets, "aud,usd", status, body


def _generate_events(chance):
    timestamps = [
        None,
        datetime(2026, 3, 8, 2, 30),
        *[
            datetime(2026, 4, 4, *hour_minute)
            for hour_minute in ((15, 30), (16, 10), (13, 0))
        ],
    ]
    for _ in range(60):
        value = chance.choice([None, math.nan, 1.0, 2.0, 3.0])
        yield -chance.randrange(1, 30), chance.choice(timestamps), 1, chance.choice(
            [None, "view", "View"]
        ), value, None
