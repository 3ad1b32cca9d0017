"""Synthetic raw tables with edge cases: nulls, duplicates, rounding ties and malformed text.

The data is skewed: one product accounts for a third of each table, and a third of the sales duplicate one row.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from shelfledger.sources.extracts import EXTRACTS
from tests.support import camel_case, write_raw_tables

DESCRIPTIONS = [
    "Gin",
    "GIN",
    "Gin ",
    "Gim",
    'Rosé, "Dry"',
    'Rose,  "Dry"',
    "清酒",
    "😀",
    "ｚ",
    "x" * 2000,
    "",
    " ",
    None,
]
SIZES = ["750mL", "750ML", "1.75L", "375mL", " 1L", "187mL 4 Pk", "", None]
VENDOR_NAMES = ["ACME", "acme ", "BRÜHL", "Cask & Co", "Unknown", " ", None]
EDGE_CASE_AMOUNTS = [
    "1.005",
    "7.336667",
    "2.00005",
    " 12.40 ",
    "1.240E+01",
    ".5",
    "5.",
    "0",
    "-3.50",
    "0.00001",
    None,
]
INVALID_AMOUNTS = ["", "$12.40", "12,40", "NaN", "Infinity", "1e999", "12d", "\t5"]
EDGE_CASE_COUNTS = [
    "0",
    "-2",
    " 12",
    "+12",
    "007",
    "12.5",
    "12 cs",
    "",
    "3000000000",
    None,
]
INVALID_DATES = [
    "",
    "TBD",
    "02/30/2024",
    "2024-02-30",
    "2024-3-1",
    "3/1/2024",
    " 2024-03-01",
    "2024-03-1T",
    None,
]


class _RowGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def product(self) -> dict:
        if self.random() < 1 / 3:
            return {"brand": 1, "description": "Gin"}
        brand = self.randint(1, 12)
        description = self.mostly(DESCRIPTIONS[brand - 1], DESCRIPTIONS)
        return {
            "brand": self.mostly(brand, [None, 0, -4, 2**40], 0.08),
            "description": description,
        }

    def order(self) -> dict:
        po_number = self.randint(1, 60)
        return {
            "vendor_number": self.mostly(po_number % 9, [None], 0.05),
            "po_number": self.mostly(po_number, [None], 0.05),
        }

    def amount(self) -> str | None:
        return self.mostly(
            f"{self.randint(300, 1500) / 100:.2f}",
            EDGE_CASE_AMOUNTS + INVALID_AMOUNTS,
            0.3,
        )

    def count(self) -> str | None:
        return self.mostly(str(self.randint(1, 12)), EDGE_CASE_COUNTS)

    def day(self, layout: str) -> str | None:
        day = date(2023, 12, 26) + timedelta(
            days=self.randrange(0, 380, self.choice([1, 7]))
        )
        return self.mostly(layout.format(day), INVALID_DATES, 0.1)

    def iso_day(self) -> str | None:
        return self.day("{0:%Y-%m-%d}")

    def us_days(self, *columns: str) -> dict:
        return {name: self.day("{0:%m/%d/%Y}") for name in columns}

    def stamp(self) -> dict:
        return {
            "loaded_at": datetime(2024, 2, 1)
            + timedelta(days=self.randrange(0, 330, 9))
        }

    def sales(self) -> dict:
        quantity = self.mostly(self.randint(1, 6), [-1, -3, 0])
        price = self.mostly(
            self.choice([8.0, 9.99, 10.0, 12.5, 16.0]),
            [0.0, 0.025, 7.125, 3.333333, -5.0],
        )
        return {
            "store": self.mostly(self.randint(1, 6), [None], 0.05),
            **self.product(),
            "size": self.mostly("750mL", SIZES, 0.5),
            "classification": self.mostly(1, [2, 3, None], 0.4),
            "sales_quantity": self.mostly(quantity, [None], 0.05),
            "sales_dollars": self.mostly(
                round(quantity * price, 3),
                [None, 0.0, 1.005, float("nan"), float("inf")],
            ),
            "sales_price": self.mostly(price, [None, float("nan")], 0.05),
            "sales_date": self.mostly(
                self.iso_day(), [self.day("{0.month}/{0.day}/{0.year}")]
            ),
            **self.stamp(),
        }

    def purchases(self) -> dict:
        order = self.order()
        vendor_name = self.mostly(
            f"VENDOR {order['vendor_number']}", VENDOR_NAMES, 0.04
        )
        amounts = {
            "quantity": self.count(),
            "purchase_price": self.amount(),
            "dollars": self.amount(),
        }
        dates = self.us_days("po_date", "receiving_date", "invoice_date")
        return {
            **order,
            "vendor_name": vendor_name,
            **self.product(),
            **amounts,
            **dates,
            **self.stamp(),
        }

    def invoices(self) -> dict:
        amounts = {
            "quantity": self.count(),
            "dollars": self.amount(),
            "freight": self.amount(),
        }
        return {
            **self.order(),
            **self.us_days("invoice_date", "pay_date"),
            **amounts,
            **self.stamp(),
        }

    def prices(self) -> dict:
        return {**self.product(), "price": self.amount()}

    def stock(self, date_column: str) -> dict:
        sale = self.sales()
        item_fields = {
            name: sale[name] for name in ("store", "brand", "description", "size")
        }
        count_fields = {
            "on_hand": self.count(),
            "price": self.amount(),
            date_column: self.iso_day(),
        }
        return {
            "inventory_id": self.mostly(f"A_{self.randint(1, 200)}", [None, ""], 0.05),
            **item_fields,
            **count_fields,
        }

    def price_update(self, update_id: int) -> dict:
        change = {
            "change_type": self.mostly("set", ["delete", "delete", "SET", None], 0.35)
        }
        effective = {"effective_date": self.mostly(self.iso_day(), ["2024-06-01"], 0.3)}
        price = {"price": self.mostly(self.amount(), ["8.00", "8.0"], 0.4)}
        return {
            "update_id": update_id,
            **self.product(),
            **change,
            **price,
            **effective,
            **self.stamp(),
        }

    def csv_file(self, file_id: int) -> dict:
        feed = self.mostly("sales", ["purchases", "invoices", "prices"], 0.3)
        columns = self.sample(EXTRACTS[feed].required, k=len(EXTRACTS[feed].required))
        columns = self.mostly(
            columns, [columns[1:], [*columns, "note"], [*columns, "brand"]], 0.3
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerow(
            self.mostly(camel_case(name), [name, f" {name}"]) for name in columns
        )
        for row in (getattr(self, feed)() for _ in range(self.randint(0, 6))):
            writer.writerow(map(row.get, columns))
            buffer.write(self.mostly("", ["\n", "1,2\n", 'cut,"short\n', "END\r\n"]))
        text = buffer.getvalue()
        return {
            "file_id": file_id,
            "feed": self.mostly(feed, ["returns"], 0.05),
            "file_name": f"{feed}/{self.randint(1, 20)}.csv",
            "csv_text": self.mostly(
                text,
                [None, "", f"\n{text}", f"\ufeff{text}", f'"{text}', text[:-1]],
                0.3,
            ),
            **self.stamp(),
        }

    def with_resends(self, rows: list[dict], **corrections) -> list[dict]:
        resent = [
            row | {name: generate() for name, generate in corrections.items()}
            for row in self.choices(rows, k=30)
        ]
        return rows + resent + self.choices(rows, k=20)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    gen = _RowGenerator(seed)
    sales = gen.with_resends(
        [gen.sales() for _ in range(1500)], loaded_at=lambda: datetime(2025, 1, 2)
    )
    return write_raw_tables(
        folder,
        sales=sales + [{}] * 750,
        purchases=gen.with_resends(
            [gen.purchases() for _ in range(300)], quantity=gen.count
        ),
        invoices=gen.with_resends(
            [gen.invoices() for _ in range(120)], dollars=gen.amount
        ),
        prices=[gen.prices() for _ in range(16)],
        begin_inventory=gen.with_resends(
            [gen.stock("start_date") for _ in range(120)], on_hand=gen.count
        ),
        end_inventory=gen.with_resends(
            [gen.stock("end_date") for _ in range(120)], on_hand=gen.count
        ),
        price_updates=gen.with_resends(
            [gen.price_update(update_id) for update_id in range(90)]
        ),
        csv_files=[gen.csv_file(file_id) for file_id in range(80)],
    )
