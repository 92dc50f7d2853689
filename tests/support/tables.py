"""Small tables covering the edge cases that the analyses must handle. All data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.brute import random_baskets

_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "bool": pa.bool_(),
    "text": pa.string(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
}
COLUMNS = {
    "basket_lines": "line_id:long store_id:long shopper_id:long sold_at:time loaded_at:time "
    "line:text",
    "basket_corrections": "change_id:long line_id:long op:text line:text changed_at:time",
    "basket_scans": "scan_id:long basket_id:long store_id:long item:text quantity:int "
    "unit_cents:int scanned_at:time received_at:time",
    "watch_sets": "watch_id:long store_id:long line:text",
    "item_parents": "child:text parent:text",
    "trait_lines": "record_id:long checked_on:date label:bool line:text",
    "tag_lines": "post_id:long user_id:long posted_at:time line:text",
    "past_runs": "run_id:long dataset:text started_at:time min_support:double data_size:long "
    "max_len:int",
    "pattern_lines": "pattern_line_id:long run_id:long line:text",
    "count_lines": "count_line_id:long run_id:long line:text",
    "mining_requests": "request_id:long dataset:text min_support:double data_size:long max_len:int",
    "lineitem": "l_orderkey:long l_partkey:long",
    "part": "p_partkey:long p_brand:text",
    "orders": "o_orderkey:long o_custkey:long o_orderstatus:text o_orderpriority:text "
    "o_totalprice:double",
    "customer": "c_custkey:long c_mktsegment:text",
    "events": "event_id:long user_id:long ts:time event_type:text",
    "documents": "doc_id:long text:text",
}

# Items that look alike, have an unexpected sort order, or contain file format delimiters.
EDGE_CASE_ITEMS = [
    *"417 9 10 77 077 Deli deli a a,b c, d] [e 12:30 , : ) it's \" \\ %s ${x}".split(),
    "a\vb",
    "a\N{NO-BREAK SPACE}b",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{ZERO WIDTH NO-BREAK SPACE}x",
    "y\N{LINE SEPARATOR}",
    "\N{RED APPLE}",
]
_INVALID_ITEMS = [None, "", "two words", "tab\t"]
# Synthetic result lines that are deliberately malformed.
MALFORMED_PATTERN_LINES = [
    None,
    "",
    "[] : \t3",
    "[a b] : \t3",
    "[a, ] : \t3",
    "[, a] : \t3",
    "[a, , b] : \t3",
    "[a,  b] : \t3",
    "[a] : 3",
    "[a] : \t",
    "[a] : \t-3",
    "[a] : \t3\n",
    " [a] : \t3",
    "[a] : \t1234567890123456789",
    "[a] : \t\N{ARABIC-INDIC DIGIT THREE}",
    "[a] : \t3[b] : \t4",
]
MALFORMED_COUNT_LINES = [
    None,
    "",
    "a",
    "item count",
    "a 3x",
    "a -3",
    "a 1234567890123456789",
]

_START = datetime(2025, 3, 31)


def write(folder: Path, rows: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``rows`` are written empty."""
    for name, columns in COLUMNS.items():
        fields = [column.split(":") for column in columns.split()]
        schema = pa.schema([(field, _TYPES[type_name]) for field, type_name in fields])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table."""
    rng = _DirtyDataGenerator(7)
    return {
        **_generate_transaction_rows(rng),
        **_generate_feed_rows(rng),
        **_generate_saved_run_rows(rng),
        **_generate_warehouse_rows(rng),
    }


class _DirtyDataGenerator(random.Random):
    """Random data generator that injects nulls, key skew, duplicates and irregular whitespace."""

    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def key(self, n_keys: int) -> int:
        """Return a skewed random key, with hot key 1 chosen a third of the time."""
        return 1 if self.random() < 1 / 3 else self.randint(2, n_keys)

    def time(self, days: int = 21) -> datetime:
        """Return a timestamp on a 30-minute grid, so ties and exact gap boundaries are common."""
        return _START + timedelta(minutes=30) * self.randrange(48 * days)

    def line(self, items: Sequence[str]) -> str | None:
        separators = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\f"]
        return self.maybe("".join(item + self.choice(separators) for item in items))

    def lines(
        self, n_lines: int, max_basket_size: int, items: Sequence[str] = EDGE_CASE_ITEMS
    ) -> list:
        baskets = random_baskets(self.getrandbits(32), n_lines, items, max_basket_size)
        return [self.line(basket) for basket in baskets]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 8)


def _generate_transaction_rows(rng: _DirtyDataGenerator) -> dict[str, list[tuple]]:
    receipts = [*rng.lines(500, 5), *["417 9 10"] * 250, " ".join(EDGE_CASE_ITEMS)]
    tags = [*EDGE_CASE_ITEMS, *(f"tag{i}" for i in range(60))]
    chain = [f"link{i} link{i + 1}" for i in range(12)] * 2

    def make_receipt(line_id: int, line: str | None) -> tuple:
        store_id = rng.key(4)
        shopper_id = rng.maybe(rng.key(120))
        return line_id, store_id, shopper_id, rng.maybe(rng.time()), rng.time(), line

    def make_trait_record(record_id: int) -> tuple:
        traits = [f"{trait}{rng.choice('00012')}" for trait in "abcdef"]
        is_faulty = "a0" in traits and "b0" in traits
        line = rng.line([*traits, traits[0].upper(), "always"])
        return record_id, rng.maybe(rng.time().date()), rng.maybe(is_faulty), line

    return {
        "basket_lines": [
            make_receipt(line_id, line) for line_id, line in enumerate(receipts)
        ],
        "trait_lines": [make_trait_record(record_id) for record_id in range(300)],
        "tag_lines": [
            (post_id, rng.maybe(rng.key(5)), rng.maybe(rng.time(days=4)), line)
            for post_id, line in enumerate([*rng.lines(300, 5, tags), *chain])
        ],
    }


def _generate_feed_rows(rng: _DirtyDataGenerator) -> dict[str, list[tuple]]:
    def make_scan(scan_id: int) -> tuple:
        item = rng.choice([*EDGE_CASE_ITEMS[:14], "417", *_INVALID_ITEMS])
        amounts = rng.choice([1, 1, 2, 0, -1, None]), rng.choice(
            [99, 250, 2**31 - 1, 0, None]
        )
        time = rng.time()
        delay = timedelta(seconds=rng.choice([-5, 5, 5, 3600, 3601]))
        return (
            scan_id,
            rng.maybe(rng.key(50)),
            1,
            item,
            *amounts,
            rng.maybe(time),
            time + delay,
        )

    def make_correction(change_id: int, line: str | None) -> tuple:
        op = rng.choice(["put", "put", "put", "delete", "delete", "PUT", "void", None])
        return (
            change_id,
            rng.maybe(rng.key(1100)),
            op,
            line,
            rng.maybe(rng.time(days=1)),
        )

    shelves = [(item, f"shelf/{i % 5}") for i, item in enumerate(EDGE_CASE_ITEMS[:-3])]
    aisles = [("shelf/0", "aisle/0"), ("shelf/1", "aisle/0"), ("shelf/1", "aisle/1")]
    cycles = [
        ("aisle/1", "dept/0"),
        ("dept/0", "aisle/1"),
        ("shelf/4", "shelf/4"),
        ("9", "10"),
    ]
    return {
        "basket_scans": rng.with_copies([make_scan(scan_id) for scan_id in range(400)]),
        "basket_corrections": rng.with_copies(
            [
                make_correction(change_id, line)
                for change_id, line in enumerate(rng.lines(150, 4))
            ]
        ),
        "watch_sets": [
            (watch_id, rng.choice([None, 1, 2, 9]), line)
            for watch_id, line in enumerate([*rng.lines(60, 6), "unsold", "417 unsold"])
        ],
        "item_parents": rng.with_copies(
            [*shelves, *aisles, *cycles, *(("77", parent) for parent in _INVALID_ITEMS)]
        ),
    }


def _generate_saved_run_rows(rng: _DirtyDataGenerator) -> dict[str, list[tuple]]:
    counts = [0, 3, 3, 4, "005", 6, 5_000_000_000]
    itemsets = [
        items for items in random_baskets(3, 400, EDGE_CASE_ITEMS[7:], 4) if items
    ]
    pattern_lines = [
        f"[{', '.join(items)}] : \t{rng.choice(counts)}" for items in itemsets
    ]
    count_lines = [
        rng.line([items[0], str(rng.choice(counts)), *items[3:]]) for items in itemsets
    ]
    requests = [
        ("basket_lines", 0.02, None, 3),
        ("basket_lines", 0.02, None, 3),
        ("basket_lines", 0.07, 100, 2),
        ("basket_lines", 1.0, None, 2),
        ("trait_lines", 0.3, None, 2**31 - 1),
        ("trait_lines", 0.5, 6_000_000_000, 3),
        ("tag_lines", 0.1, None, 0),
        ("tag_lines", 0.1, None, -1),
        ("tag_lines", 0.1, None, None),
        ("tag_lines", 0.1, 0, 2),
        *(
            ("tag_lines", min_support, None, 2)
            for min_support in (None, 0.0, 1.5, float("nan"))
        ),
        *((dataset, 0.1, None, 2) for dataset in (None, "Tag_Lines")),
    ]
    return {
        "past_runs": [
            (
                run,
                f"depot-{run % 3}",
                _START + timedelta(hours=run % 2),
                0.07,
                10**run,
                run % 4,
            )
            for run in (1, 2, 3, 4, 5, 7, 10, 11)
        ],
        "pattern_lines": [
            (line_id, rng.key(8), line)
            for line_id, line in enumerate([*pattern_lines, *MALFORMED_PATTERN_LINES])
        ],
        "count_lines": [
            (line_id, rng.key(8), line)
            for line_id, line in enumerate([*count_lines, *MALFORMED_COUNT_LINES])
        ],
        "mining_requests": [
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
    }


def _generate_warehouse_rows(rng: _DirtyDataGenerator) -> dict[str, list[tuple]]:
    prices = [
        None,
        float("nan"),
        float("inf"),
        -0.0,
        0.0,
        5.0,
        5.0,
        5.0,
        7.5,
        9.0,
        12.0,
    ]
    names = ["view", "View", "click", "buy", "rate", "leave", *_INVALID_ITEMS]

    def make_order(key: int) -> tuple:
        customer_key = rng.maybe(rng.key(14))
        status = rng.maybe("O")
        return key, customer_key, status, rng.choice(names), rng.choice(prices)

    return {
        "lineitem": rng.with_copies(
            [(rng.key(90), rng.maybe(rng.randint(1, 34))) for _ in range(400)]
        ),
        "part": [(key, rng.choice(names)) for key in range(1, 31)],
        "orders": [make_order(key) for key in range(200)],
        "customer": [(key, rng.choice(names)) for key in range(1, 12)],
        "events": rng.with_copies(
            [
                (
                    event_id,
                    rng.maybe(rng.key(9)),
                    rng.maybe(rng.time(days=3)),
                    rng.choice(names),
                )
                for event_id in range(300)
            ]
        ),
        "documents": list(enumerate(rng.lines(40, 80))),
    }
