"""Generate low-cardinality input tables with frequent ties, nulls and duplicates.

All data, including the malformed payloads, is synthetic. Keys are skewed: market 1 and series 1
account for about half of the rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow.parquet as pq

from quotemill.feeds import FEEDS
from quotemill.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table

_MARKETS = [
    (1, "Uno", "America/Havana"),
    (2, None, "Asia/Kathmandu"),
    (3, "Tres", "+03:00"),
    (-4, "Menos", None),
    (6, "Mudo", "Europe/Madrid"),
]
_SERIES = [
    (1, 1, "a", 30),
    (2, 1, None, 0),
    (3, 1, "c", 1440),
    (4, 3, "d", 60),
    (5, 1, "e", None),
]
_DST_TRANSITION_DATES = ["2025-11-02", "2026-03-08"]
_MALFORMED_PAYLOADS = [
    "",
    "<html>",
    '{"results": [',
    "[1] [2]",
    "{'a': 1}",
    "NaN",
    "[1,]",
    '{"a": 1} x',
]
_WRONG_SCHEMA_PAYLOADS = [
    "null",
    "[]",
    "{}",
    "7",
    '"text"',
    '{"results": {}}',
    '{"casa": "blue"}',
]
_EDGE_CASE_NUMBERS = [
    None,
    0,
    -5.5,
    "N/E",
    "",
    "17,50",
    " 12.5 ",
    "1.25e2",
    10**8,
    99.99995,
    True,
]


def write_dirty_tables(output_dir: Path, seed: int = 0) -> None:
    """Write every input table to ``output_dir`` as Parquet."""
    generator = _RandomDataGenerator(seed)
    tables = {
        "markets": _MARKETS,
        "series_info": _SERIES,
        "feed_pulls": map(generator.pull, range(200)),
        "landing_files": map(generator.offer, range(200)),
        "quote_history": [quote for i in range(500) for quote in generator.quotes(i)],
        "series_history": [
            value for i in range(400) for value in generator.series_values(i)
        ],
    }
    for feed in FEEDS:
        tables[f"raw_{feed}"] = [
            generator.document(feed, index) for index in range(120)
        ]
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), output_dir / f"{name}.parquet"
        )


class _RandomDataGenerator(Random):
    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def market(self) -> int:
        return self.choice([1, 1, 1, 1, 2, 2, 3, -4, 5])

    def instant(self) -> datetime:
        return datetime(2026, 4, 20) + timedelta(hours=12 * self.randrange(148))

    def price(self, base_price: int) -> Any:
        valid_price = base_price + self.randrange(-8, 9) / 4
        return self.mostly(
            valid_price, None, None, None, 0, -valid_price, valid_price * 10
        )

    def feed(self) -> str:
        return self.mostly(self.choice(FEEDS), "legacy", "Official")

    def array(self, items: list) -> Any:
        return self.mostly(
            items, [], None, items[0], [*items, None], [5, *items], items + items
        )

    def payload(self, feed: str, now: datetime) -> str:
        days = [now - timedelta(days=days_back) for days_back in range(3)]
        builders = {
            "official": self.official,
            "parallel": self.parallel,
            "series": self.series,
        }
        text = json.dumps(builders.get(feed, self.catalog)(days), indent=1)
        duplicate_key_json = text.replace(
            "{", '{"valor": 1, "casa": "blue", "results": [0], '
        )
        return self.mostly(
            self.mostly(text, duplicate_key_json),
            *_MALFORMED_PAYLOADS,
            *_WRONG_SCHEMA_PAYLOADS,
        )

    def number(self, base_value: int) -> Any:
        return self.mostly(base_value + self.randrange(9) / 4, *_EDGE_CASE_NUMBERS)

    def official(self, days: list[datetime]) -> Any:
        dates = (
            self.mostly(f"{day:%F}", None, "", "2026-02-30", "01/06/2026")
            for day in days
        )
        values = [{"fecha": day, "valor": self.number(100)} for day in dates]
        result = {
            "idVariable": self.mostly(4, "5", "cuatro", None),
            "detalle": self.array(values),
        }
        return {"results": self.array([result])}

    def parallel(self, days: list[datetime]) -> Any:
        timestamps = [
            f"{days[0]:%FT%T}{suffix}" for suffix in (".000Z", "", "+05:30", ".5-03:00")
        ]
        quotes = [
            {
                "casa": self.mostly(casa, None, "", "Blue", "crípto"),
                "nombre": casa.title(),
                "compra": self.number(140),
                "venta": self.number(100 if casa == "oficial" else 150),
                "fechaActualizacion": self.mostly(
                    *timestamps, None, "ayer", f"{days[0]:%F}"
                ),
            }
            for casa in ("oficial", "blue", "cripto")
        ]
        return self.array(quotes)

    def series(self, days: list[datetime]) -> Any:
        def make_entry(code: str) -> dict:
            dates = (
                [f"{d:%d/%m/%Y}", f"{d.day}/{d.month}/2026", "31/6/2026"] for d in days
            )
            values = [
                {"fecha": self.mostly(*variants), "dato": self.number(17)}
                for variants in dates
            ]
            return {
                "idSerie": self.mostly(code, None, code.lower()),
                "datos": self.array(values),
            }

        return {
            "bmx": {
                "series": self.array([make_entry("SF46410"), make_entry("SF60653")])
            }
        }

    def catalog(self, _: list[datetime]) -> Any:
        entries = [
            {
                "idVariable": self.mostly(n, None, "2", 2**31),
                "descripcion": self.mostly("ñ", None),
            }
            for n in (1, 2)
        ]
        return {"results": self.array(entries)}

    def document(self, feed: str, index: int) -> tuple:
        fetched_at = self.instant()
        loaded_at = fetched_at + timedelta(days=self.mostly(0, 3, 9))
        return (
            index * 3,
            self.market(),
            f"f{index}.json",
            loaded_at,
            self.payload(feed, fetched_at),
        )

    def pull(self, index: int) -> tuple:
        feed = self.feed()
        status = self.mostly(self.choice([200, 200, 503]), None, 304, 400, 429)
        fetched_at = datetime(2026, 6, 29, 23, 59, 58) + timedelta(
            seconds=self.randrange(8) / 2
        )
        body = self.mostly(self.payload(feed, fetched_at), None)
        return -index, self.market(), feed, fetched_at, status, body

    def offer(self, index: int) -> tuple:
        feed = self.feed()
        file_name = f"f{self.randrange(112, 124)}{self.mostly('.json', '.JSON')}"
        arrived_at = datetime(2026, 6, 29, 22) + timedelta(hours=2 * self.randrange(3))
        text = self.mostly(self.payload(feed, self.instant()), None)
        return -index, self.market(), feed, file_name, arrived_at, text

    def quotes(self, pull_index: int) -> Iterator[tuple]:
        market_id = self.market()
        loaded_at = self.instant()
        for casa in [
            "oficial",
            "blue",
            *self.choices(["blue", "bolsa", "cripto"], k=2),
        ]:
            base_price = 100 if casa == "oficial" else 120 + 30 * (loaded_at.month == 6)
            sell_price = base_price if market_id == 2 else self.price(base_price)
            updated_at = loaded_at - timedelta(hours=self.mostly(0, 1, 72, 73))
            raw_casa = self.mostly(casa, casa, None, "", "blue ")
            event_time = self.mostly(updated_at, None)
            quote = (
                pull_index // 2,
                market_id,
                loaded_at,
                raw_casa,
                self.price(base_price - 1),
                sell_price,
                event_time,
            )
            yield from [quote] * self.mostly(1, 2)

    def series_values(self, pull_index: int) -> Iterator[tuple]:
        series_id = self.choice([1, 1, 1, 1, 2, 2, 3, 3, 4, 5, 9, None])
        loaded_at = self.instant()
        for days_back in range(6):
            day = self.mostly(
                (loaded_at - timedelta(days=days_back)).date(), loaded_at.date()
            )
            random_value = self.mostly(50 + self.randrange(9), self.price(5))
            value = {3: 7.25, 4: None}.get(series_id, random_value)
            yield pull_index // 2, series_id, loaded_at, self.mostly(
                day, day, None, *_DST_TRANSITION_DATES
            ), value
