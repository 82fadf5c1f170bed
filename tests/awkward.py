"""Generate a small synthetic market dataset in which nearly every value is dirty or a boundary case.

Values are sampled from short lists to force key collisions and interactions between rules.
The corrupted text is deliberate.
"""

import json
import random
from datetime import date, timedelta
from itertools import count

from marketlake.datasets import ALL_DATASETS, BAR_DATASETS, STATEMENT_DATASETS
from marketlake.operators.ratings import RATINGS
from marketlake.sources import tables
from tests.landing import ALL_COLUMNS, NAN, Landing, make_fetch, make_stored_file, utc

KNOWN_SYMBOLS = [
    "AAA",
    "AAB",
    "NA",
    "BRK.B",
    "0054.SX",
    "^IDX",
    "aaa",
    "ÉCO",
    " PAD",
    "",
    "ZED",
    "ZEE",
]
SYMBOLS = [*KNOWN_SYMBOLS, "GHOST"]
TICKERS = ["MYR=X", "MYR=X", "GBP=X", "MYR", "=X", "A,B=X=X"]
ZONES = [
    "America/New_York",
    "Australia/Sydney",
    "Asia/Kathmandu",
    "UTC",
    "Mars/Olympus",
    "+08:00",
    "",
    None,
]
FLAGS = [False, False, False, True, None]
PRICES = [1.5, 1.5, 2.25, 3.0, 10.0, 0.0, -2.0, NAN, None]
VOLUMES = [0, 100, 250, -5, None]
TIMESTAMPS = [
    utc(text)
    for text in (
        "2023-12-31 10:00",
        "2024-01-31 23:59:59.999999",
        "2024-02-14 23:59:59",
        "2024-02-15 00:00",
        "2024-03-01 00:00",
        "2024-03-10 06:59",
        "2024-03-11 02:30",
        "2024-03-15 12:00",
        "2024-03-16 00:00",
        "2024-03-18 00:00",
        "2024-05-01 08:00",
    )
]
DAYS = [date(2023, 11, 15) + timedelta(days=offset) for offset in range(122)]
BAD_TIMES = [
    None,
    "",
    "NaT",
    "2024-02-30 00:00:00+00:00",
    "2024-03-01 00:00:00",
    "2024-03-01 24:00:00+00:00",
]
SOURCE_COLUMNS = [ALL_COLUMNS] * 12 + [ALL_COLUMNS[:4], ["open", None], [], None]
PERIOD_LABELS = ["2023-09-30", "2023-09-30", "2023-12-31", "2023-12-31"]
ITEM_LABELS = [
    "Net Income",
    "Net Income",
    "net income",
    "Total Revenue",
    " Cash, `net`.",
    'a "b"\nc',
    "",
    "symbol",
]
BAD_LABELS = ["TTM", "2023-06-31", "2023-9-30", "2023-09-30", None]
BAD_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"content": {"id": "a1"',
    '{"content": {"id": "a1"}} x',
    "{'a': 1}",
]


class EdgeCaseGenerator:
    """Generate rows for every landing table from a single random seed."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._batch_ids = iter(self._random.sample(range(1, 10_000), 2_000))
        self._fetches = []

    def land(self, landing: Landing) -> None:
        """Write all tables to the landing zone."""
        landing.add(tables.SYMBOLS, [self._symbol(symbol) for symbol in KNOWN_SYMBOLS])
        landing.add(tables.SYNC_STATE, self._state())
        landing.add(
            tables.DAILY_BARS,
            *(self._daily_bars(symbol) for symbol in self._some(SYMBOLS, 0.9)),
        )
        landing.add(
            tables.MINUTE_BARS,
            *(self._minute_bars(symbol) for symbol in self._some(SYMBOLS, 0.9)),
        )
        landing.add(tables.STORE_FILES, self._files())
        feeds = {
            tables.BAR_FEED: [self._bar_fetch() for _ in range(60)]
            + [self._long_currency_fetch()],
            tables.STATEMENT_FEED: [self._statement_fetch() for _ in range(120)],
            tables.RATING_FEED: [self._rating_fetch() for _ in range(30)],
            tables.INFO_FEED: [self._info_fetch() for _ in range(70)],
            tables.NEWS_FEED: [self._news_fetch() for _ in range(20)],
            tables.FETCH_LOG: [
                self._attempts(*fetch) for fetch in self._logged_fetches()
            ],
            tables.TASK_EVENTS: [self._events(task_id) for task_id in range(30)],
        }
        for table, batches in feeds.items():
            rows = [row for batch in batches for row in batch]
            rows += self._some(rows, 0.2)
            self._random.shuffle(rows)
            landing.add(table, rows)

    def _some(self, items: list, fraction: float) -> list:
        return [item for item in items if self._random.random() < fraction]

    def _mostly(self, default: object, edge_cases: list) -> object:
        return default if self._random.random() < 0.88 else self._pick(edge_cases)

    def _fetch(
        self, dataset: str, symbol: str, rows: list[dict], /, **common_fields: object
    ) -> list[dict]:
        self._fetches.append((next(self._batch_ids), symbol, dataset))
        return make_fetch(
            self._fetches[-1][0],
            symbol,
            rows,
            fetched_at=self._pick(TIMESTAMPS),
            **common_fields,
        )

    def _prices(self) -> dict:
        return {
            name: self._pick(PRICES) for name in ("open", "high", "low", "close")
        } | {"volume": self._pick(VOLUMES)}

    def _symbol(self, symbol: str) -> dict:
        choices = {
            "name": ["Alpha, Inc.", "", None],
            "sector": ["Energy", "Energy", "energy", "", None],
            "industry": ["Oil", "Oil", "Oil", "Gas", "", None],
            "country": ["Malaysia", "Malaysia", "malaysia", None],
            "exchange": ["ONE", "ONE", "TWO", "", None],
            "delisted": FLAGS,
            "exchange_tz": ZONES,
            "currency": ["USD", "MYR", "MYR", "GBP", "", None],
        }
        return {"symbol": symbol} | {
            name: self._pick(options) for name, options in choices.items()
        }

    def _state(self) -> list[dict]:
        time_columns = (
            "first_day",
            "last_day",
            "last_update",
            "next_update",
            "last_check",
            "next_check",
        )
        return [
            {"symbol": symbol, "dataset": dataset, "delisted": self._pick(FLAGS)}
            | {
                "record": self._pick([True, True, True, False, None]),
                "minute_rows": self._pick([10_000, 10_001, None]),
            }
            | {name: self._pick([*TIMESTAMPS, None, None]) for name in time_columns}
            for symbol in SYMBOLS
            for dataset in self._some([*ALL_DATASETS, "options"], 0.9)
        ]

    def _daily_bars(self, symbol: str) -> list[dict]:
        bars = []
        for day in self._some(
            [date(2023, 1, 2), date(2023, 1, 3), *DAYS],
            self._pick([0.03, 0.95, 0.95, 0.95]),
        ):
            close = self._mostly(round(self._random.uniform(9, 11), 1), PRICES)
            bar = self._prices() | {
                "close": close,
                "adj_close": self._mostly(None, PRICES),
            }
            bar["dividends"] = self._mostly(0.0, [0.25, 50.0, -1.0, NAN, None])
            bars.append(
                {"symbol": symbol, "bar_date": day}
                | self._pick([bar] * 30 + [{}, {"close": NAN}])
            )
        return bars

    def _minute_bars(self, symbol: str) -> list[dict]:
        step_seconds = self._pick(
            [[60], [60, 60, 60, 0], [60, 60, 120, 420, 0, 30, 40_000, 86_400]]
        )
        ts = self._pick(
            [utc("2024-03-07 14:40"), utc("2024-03-08 23:55"), utc("2024-03-10 06:50")]
        )
        bars = []
        for seq in self._random.sample(range(100), self._pick([1, 2, 30])):
            ts += timedelta(seconds=self._pick(step_seconds))
            bar = {
                "symbol": symbol,
                "seq": seq,
                "ts": self._pick([ts] * 60 + [None]),
                **self._prices(),
            }
            bars.append(
                bar
                | {
                    "adj_close": self._pick(PRICES),
                    "source_columns": self._pick(SOURCE_COLUMNS),
                }
            )
        return bars

    def _bar(self, bar_time: str) -> dict:
        return self._prices() | {
            "bar_time": self._mostly(bar_time, BAD_TIMES),
            "adj_close": self._pick(
                [
                    "1.5",
                    " 2.25 ",
                    "-3",
                    "1e1",
                    "1e999",
                    "NaN",
                    "n/a",
                    "1d",
                    "12,50",
                    "",
                    None,
                ]
            ),
            "dividends": self._pick(
                ["0.0", "0.25 USD", "-1,020.5", "Kr. 7", "0.1.2", "2e-3", "n/a", None]
            ),
            "source_columns": self._pick(SOURCE_COLUMNS),
        }

    def _bar_fetch(self) -> list[dict]:
        dataset = self._pick(BAR_DATASETS)
        times = [
            f"{day} 00:00:00{offset}"
            for day in DAYS[-8:]
            for offset in ("-04:00", "+11:00")
        ]
        if dataset == "minute_history":
            templates = (
                "2024-03-10 22:{}:00-04:00",
                "2024-03-11 02:{}:00+00:00",
                "2024-03-15 09:{}:30+08:00",
            )
            times = [
                template.format(minute)
                for template in templates
                for minute in range(28, 37)
            ]
        bars = [self._bar(self._pick(times)) for _ in range(self._pick([1, 4, 12, 70]))]
        return self._fetch(
            dataset,
            self._pick(TICKERS if dataset == "currency" else SYMBOLS),
            bars,
            dataset=dataset,
        )

    def _long_currency_fetch(self) -> list[dict]:
        bars = [self._bar(f"{day} 00:00:00+00:00") for day in DAYS[5:] * 2]
        return self._fetch("currency", self._pick(TICKERS), bars, dataset="currency")

    def _statement_fetch(self) -> list[dict]:
        label_columns = self._random.sample(["row_label", "col_label"], 2)
        cells = []
        for _ in range(self._pick([1, 3, 10])):
            labels = (
                self._mostly(self._pick(options), BAD_LABELS)
                for options in (PERIOD_LABELS, ITEM_LABELS)
            )
            cells.append(
                dict(zip(label_columns, labels, strict=True))
                | {"value": self._pick(PRICES)}
            )
        statement = self._mostly(self._pick(STATEMENT_DATASETS), ["earnings"])
        frequency = self._pick(["quarterly", "quarterly", "annual"])
        return self._fetch(
            statement,
            self._pick(SYMBOLS[6:]),
            cells,
            statement=statement,
            frequency=frequency,
        )

    def _rating_fetch(self) -> list[dict]:
        periods = [
            "0m",
            "-1m",
            "-2m",
            " -1m ",
            "-1",
            "+1m",
            "m-m3",
            "-1M",
            "1.5m",
            "12345m",
            "",
            None,
        ]
        counts = [0, 0, 0, 1, 2, -1, 2**31 - 1, None]
        rows = [
            {"period": self._pick(periods)}
            | {name: self._pick(counts) for name in RATINGS}
            for _ in range(4)
        ]
        return self._fetch("recommendations", self._pick(SYMBOLS), rows)

    def _profile(self) -> str | None:
        choices = {
            "longName": ["Alpha", "Alpha", "Alpha", "控股 NaN"],
            "sector": ["Energy", "Energy", "Energy", "", 7, None],
            "longBusinessSummary": [
                'Says "Infinity", twice\\',
                "Drills.",
                "",
                None,
                {"text": "nested"},
            ],
            "trailingPE": [1.5, NAN, float("inf"), float("-inf")],
        }
        profile = {
            name: self._pick(choices[name]) for name in self._some(list(choices), 0.85)
        }
        amounts = [100, 2.5e9, 10**30, 7, 0, -5, "12", True, None, NAN, [1]]
        profile |= dict.fromkeys(
            ["marketCap", "sharesOutstanding"],
            amounts[len(self._fetches) % len(amounts)],
        )
        return self._mostly(
            json.dumps(profile, indent=self._pick([None, 1])), BAD_PAYLOADS
        )

    def _info_fetch(self) -> list[dict]:
        (row,) = self._fetch(
            "info", self._pick(SYMBOLS[2:]), [{"payload": self._profile()}]
        )
        return [{name: value for name, value in row.items() if name != "seq"}]

    def _news_fetch(self) -> list[dict]:
        choices = {
            "title": ["Up", " ", "", 5, None],
            "pubDate": [
                "2024-03-10T03:00:00Z",
                "2024-01-05T23:30:00Z",
                "2030-01-01T00:00:00Z",
                "2024-03-10",
            ],
            "provider": [{"url": "inner", "isHosted": True}, {"url": None}, {}],
            "provider_url": ["outer", ""],
            "thumbnail": [
                {"resolutions": [{"url": "a", "width": 9}, {"url": "b"}]},
                [[0.5, 2]],
                [None, 1],
                [],
            ],
            "storyline": [{"items": [1]}],
            "storyline_items": [0, False],
        }

        def make_payload() -> str | None:
            keys = self._random.sample(list(choices), 6)
            content = {
                "id": self._mostly(f"a{self._random.randrange(20)}", ["", 7, None])
            }
            content |= {key: self._pick(choices[key]) for key in keys}
            return self._mostly(json.dumps({"content": content}), BAD_PAYLOADS)

        return self._fetch(
            "news",
            self._pick(SYMBOLS),
            [{"payload": make_payload()} for _ in range(self._pick([1, 5]))],
        )

    def _logged_fetches(self) -> list[tuple]:
        empty_fetches = [
            (next(self._batch_ids), self._pick(SYMBOLS), self._pick(ALL_DATASETS))
            for _ in range(100)
        ]
        return self._some(self._fetches, 0.8) + empty_fetches

    def _attempts(self, batch_id: int, symbol: str, dataset: str) -> list[dict]:
        request = {
            "batch_id": batch_id,
            "symbol": symbol,
            "dataset": dataset,
            "task_id": self._random.randrange(32),
        }
        return [
            request
            | {
                "attempt": attempt,
                "requested_at": TIMESTAMPS[4]
                + timedelta(seconds=30 * self._random.randint(-30, 30)),
            }
            | {
                name: self._pick([*TIMESTAMPS, None, None, None])
                for name in ("range_start", "range_end")
            }
            | {
                "outcome": self._pick(
                    ["ok", "rate_limited", "rate_limited", "error", None]
                )
            }
            for attempt in range(1, self._pick([2, 3, 4]))
        ]

    def _events(self, task_id: int) -> list[dict]:
        task_names = [
            "spider_history",
            "spider_news",
            "spider_info",
            "backup_stock",
            None,
        ]
        events = [
            ("start", ts)
            for ts in self._random.sample(TIMESTAMPS[:7], self._pick([0, 1, 1, 1, 2]))
        ]
        events += [
            ("end", ts)
            for ts in self._random.sample(TIMESTAMPS, self._pick([0, 1, 1, 2]))
        ]
        return [
            {
                "task_id": task_id,
                "event_type": event_type,
                "event_time": ts,
                "task_name": self._pick(task_names),
            }
            | {
                "status": self._pick(["success", "failed", "running", None]),
                "message": self._pick(["a\nb", None]),
            }
            for event_type, ts in events
        ]

    def _delimited(
        self, separator: str, choices: dict[str, list[str]], num_rows: int
    ) -> str:
        columns = list(choices)
        header = [columns[0], *self._some(columns[1:], 0.85)]
        self._random.shuffle(header)
        rows = [
            separator.join(self._pick(choices[name]) for name in header)
            for _ in range(num_rows)
        ]
        return "\n".join(
            [
                separator.join(header),
                *(self._mostly(row, ["", "short", row + separator]) for row in rows),
            ]
        )

    def _files(self) -> list[dict]:
        numbers = ["1.5", "20", "-1", "nan", "inf", "n/a", ""]
        booleans = ["True", "false", "TRUE", r"\N"] * 4 + ["yes"]
        aware_times = [f"{day} 00:00:00+08:00" for day in DAYS[-9:-3]] * 2 + ["NaT"]
        naive_times = ["2024-03-10 23:59:59.25", "2024-03-11 00:00:00", r"\N"] * 4 + [
            "2024-02-30 00:00:00"
        ]
        mixed_times = [
            *naive_times[:4],
            "2024-03-10",
            "2024-03-11T07:00:00+08:00",
            "2024-03-10T23:00:00Z",
            "10/03/2024",
        ]
        price_headers = [
            "Open",
            "High",
            "Low",
            "Close",
            "historical_max_ohlc",
            "historical_min_ohlc",
        ]
        currency = {
            "Date": aware_times,
            "Volume": ["0", "12", "1.5", ""],
            **dict.fromkeys(price_headers, numbers),
        }
        symbol_export = {
            "symbol": [*SYMBOLS, *(f"S{i}" for i in range(40)), r"\N"],
            "name": ['Alpha "A", Inc.', " padded ", "", r"\N"],
            "notes.extra": ["x"],
            "minute_history_frequency": ["12", "1.5", r"\N"],
            **dict.fromkeys(
                ["delisted", "history_record", "minute_history_record"], booleans
            ),
            **dict.fromkeys(
                ["history_last_update", "minute_history_last_update"], naive_times
            ),
            "history_first_day": aware_times,
        }
        registry = {"symbol": [*"ABCDEFG", " A", ""], "record": booleans}
        registry |= dict.fromkeys(["last_day", "last_update"], mixed_times)
        raw_symbols = [
            "aaa",
            " AAB\t",
            "NA",
            "na",
            "",
            "brk.b\r",
            "éco",
            "ghost",
            "NEW",
            "ZED",
        ]
        contents = {
            **{
                f"currency/{name}.csv": self._delimited(",", currency, 8)
                for name in ("M/MYR", "m/MYR", "G/GBP")
            },
            **{
                f"registry/symbol_{i}.tsv": self._delimited("\t", symbol_export, 15)
                for i in range(2)
            },
            **{
                f"registry/currencies_{i}.csv": self._delimited(",", registry, 15)
                for i in range(6)
            },
            **{
                f"watch/list_{i}.txt": "\n".join(self._some(raw_symbols, 0.5))
                for i in range(2)
            },
            **{
                f"register/list_{i}.txt": "\n".join(self._some(raw_symbols, 0.5))
                for i in range(2)
            },
            **{
                f"news/{symbol[0]}/{symbol}.csv": ",id\n0,a1\n1,a1\n2,\n3,a2,x\n\n4,old"
                for symbol in SYMBOLS[:6]
            },
            **{
                f"info/{month}/{self._mostly(symbol[0], ['X'])}/{symbol}.json": self._profile()
                or b'{"a": "\xff"}'
                for symbol in SYMBOLS[:8]
                for month in self._some(
                    ["2022/12", "2023/06", "2023/07", "2023/8"], 0.6
                )
            },
            "currency/E/EUR.csv": "",
            "registry/symbol_9.tsv": "<html>gateway timeout</html>",
            "history": "not in a folder",
        }
        modified_times = (
            TIMESTAMPS[i % len(TIMESTAMPS)].replace(tzinfo=None).isoformat()
            for i in count()
        )
        return [
            make_stored_file(path, content, next(modified_times))
            for path, content in contents.items()
        ]
