"""Small sample datasets with hand-calculated totals. All names and contacts are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from orderloom.sources.tables import EVENTS, ORDERS, RAW_ORDERS, SALES

PRODUCT_ROWS = [
    (1, "Caderno", "Papelaria"),
    (2, "Caneta", "Papelaria"),
    (3, "Mouse", "Informatica"),
    (4, "Teclado", "Informatica"),
]

# Q1 sales. The ten completed sales total 105,300 cents in revenue and 63,000 cents in cost.
SALE_ROWS = [
    (1, date(2026, 1, 5), 1, 2, 2000, 1200, 0, "concluida"),
    (2, date(2026, 1, 10), 2, 10, 300, 100, 200, "concluida"),
    (3, date(2026, 1, 15), 3, 1, 8000, 5000, 500, "concluida"),
    (4, date(2026, 1, 20), 4, 1, 15000, 9000, 0, "cancelada"),
    (5, date(2026, 2, 2), 4, 2, 15000, 9000, 1000, "concluida"),
    (6, date(2026, 2, 12), 1, 3, 2000, 1200, 0, "concluida"),
    (7, date(2026, 2, 18), 2, 20, 300, 100, 0, "concluida"),
    (8, date(2026, 2, 25), 3, 2, 8000, 5000, 0, "pendente"),
    (9, date(2026, 3, 3), 3, 3, 8000, 5000, 1500, "concluida"),
    (10, date(2026, 3, 10), 4, 1, 15000, 9000, 0, "concluida"),
    (11, date(2026, 3, 18), 1, 5, 2000, 1200, 500, "concluida"),
    (12, date(2026, 3, 25), 2, 10, 300, 100, 0, "concluida"),
]

# Six new orders. Revenue from the completed ones totals 57,500 cents.
FIRST_EVENTS = [
    (
        1,
        1,
        "2026-01-01",
        "Papelaria",
        2,
        5000,
        3000,
        0,
        "concluido",
        "2026-01-04T08:00:00Z",
    ),
    (
        2,
        2,
        "2026-01-01",
        "Informatica",
        1,
        20000,
        12000,
        1000,
        "concluido",
        "2026-01-04T08:00:00Z",
    ),
    (
        3,
        3,
        "2026-01-02",
        "Papelaria",
        3,
        4000,
        2500,
        0,
        "pendente",
        "2026-01-04T08:00:00Z",
    ),
    (
        4,
        4,
        "2026-01-02",
        "Papelaria",
        5,
        1000,
        600,
        0,
        "concluido",
        "2026-01-04T08:00:00Z",
    ),
    (
        5,
        5,
        "2026-01-03",
        "Informatica",
        1,
        8000,
        5000,
        0,
        "cancelado",
        "2026-01-04T08:00:00Z",
    ),
    (
        6,
        6,
        "2026-01-03",
        "Informatica",
        2,
        12000,
        8000,
        500,
        "concluido",
        "2026-01-04T08:00:00Z",
    ),
]

# An update, a completion, a cancellation and two inserts (one backdated) bring revenue to 104,500 cents.
LATER_EVENTS = [
    (
        7,
        2,
        "2026-01-01",
        "Informatica",
        2,
        20000,
        12000,
        1000,
        "concluido",
        "2026-01-05T08:00:00Z",
    ),
    (
        8,
        3,
        "2026-01-02",
        "Papelaria",
        3,
        4000,
        2500,
        0,
        "concluido",
        "2026-01-05T08:00:00Z",
    ),
    (
        9,
        4,
        "2026-01-02",
        "Papelaria",
        5,
        1000,
        600,
        0,
        "cancelado",
        "2026-01-05T08:00:00Z",
    ),
    (
        10,
        7,
        "2026-01-04",
        "Informatica",
        1,
        15000,
        9000,
        0,
        "concluido",
        "2026-01-05T08:00:00Z",
    ),
    (
        11,
        8,
        "2026-01-01",
        "Papelaria",
        2,
        2500,
        1500,
        0,
        "concluido",
        "2026-01-05T08:00:00Z",
    ),
]
ALL_EVENTS = FIRST_EVENTS + LATER_EVENTS


def make_sale(venda_id: int | None, **changes) -> dict:
    """Build a valid, completed sale of 4,000 cents, with optional field overrides."""
    return dict(zip(SALES.columns, SALE_ROWS[0])) | {"venda_id": venda_id} | changes


def make_delivery_line(
    line_number: int, file_name: str, venda_id: int | None, **changes
) -> dict:
    """Build a valid sale record with its source file name and line number."""
    return make_sale(venda_id, linha=line_number, arquivo=file_name, **changes)


def make_event(event_seq: int, pedido_id: int, **changes) -> dict:
    """Build a valid event that completes an order of 10,000 cents."""
    ids = {"event_seq": event_seq, "pedido_id": pedido_id}
    return dict(zip(EVENTS.columns, FIRST_EVENTS[0])) | ids | changes


def event_to_order(event_row: tuple) -> dict:
    """Convert an event to a governed order record with synthetic PII."""
    _, order_id, order_date, *order_fields, _ = event_row
    pii_fields = f"DEMO_ENTIDADE_{order_id:03d}", f"demo_{order_id:03d}@example.invalid"
    return dict(zip(ORDERS.columns, (order_id, order_date, *pii_fields, *order_fields)))


def order(pedido_id: int, **changes) -> dict:
    """Build a valid, completed order of 10,000 cents, with optional field overrides."""
    return event_to_order(FIRST_EVENTS[0]) | {"pedido_id": pedido_id} | changes


def make_batch_row(
    line_number: int, delivery_id: int, batch_name: str, order_record: dict
) -> dict:
    """Return an order record with batch metadata added."""
    metadata = {
        "linha": line_number,
        "entrega": delivery_id,
        "lote": batch_name,
        "alterado_em": "2026-01-05 08:00:00Z",
    }
    return order_record | metadata


ORDER_ROWS = [event_to_order(row) for row in FIRST_EVENTS]
BATCH_ROWS = [
    make_batch_row(row[0], 1, "changes", event_to_order(row)) for row in LATER_EVENTS
]


def make_raw_order(pedido_id: str | None, **changes) -> dict:
    """Build a valid raw order, with optional field overrides."""
    raw_values = (pedido_id, "2025-01-01", "100.5", "2", "300", "site", "sul", "5", "0")
    return dict(zip(RAW_ORDERS.columns, raw_values)) | changes


def make_order_history(days: int = 240) -> list[dict]:
    """Generate five valid raw orders per day, some with missing values or outliers.

    The probability of late delivery increases with distance.
    """
    rng = random.Random(7)
    channels = ["site", " SITE ", "app", "Balcão"]
    history = []
    for i in range(5 * days):
        distance = rng.uniform(0, 1000)
        is_late = rng.random() < 1 / (1 + math.exp((550 - distance) / 200))
        order_value = 50_000 if i % 400 == 7 else rng.lognormvariate(5, 0.6)
        history.append(
            make_raw_order(
                f"PED{i:06d}",
                data_pedido=str(date(2025, 1, 1) + timedelta(days=i // 5)),
                valor_pedido=None if i % 25 == 0 else f"{order_value:.2f}",
                quantidade=str(rng.randint(1, 6)),
                distancia_km="NaN" if i % 25 == 1 else f"{distance:.1f}",
                canal=None if i % 50 == 2 else rng.choice(channels),
                regiao="ilha" if i >= 5 * days - 10 else rng.choice(["sul", "norte"]),
                atrasou=str(int(is_late)),
            )
        )
    return history


def make_dirty_history() -> list[dict]:
    """Return the order history plus twenty exact duplicates and six invalid rows."""
    history = make_order_history()
    invalid_overrides = [
        {"quantidade": "-2"},
        {"quantidade": "0"},
        {"valor_pedido": "-100"},
        {"data_pedido": "some day"},
        {"atrasou": None},
        {"distancia_km": "-5"},
    ]
    return (
        history
        + history[:20]
        + [
            make_raw_order(f"PED9{i}", **fields)
            for i, fields in enumerate(invalid_overrides)
        ]
    )
