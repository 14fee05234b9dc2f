"""Generators for small, skewed input tables full of edge cases. All names, contacts and payments are synthetic.

User id, transaction id, phone and birth date each have one hot key with a large share of the rows. Values have low
cardinality, so ties and exact boundary values are common, and every nullable column contains some nulls.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from centavo.functions.states import STATE_CODES
from centavo.sources.schemas import TABLE_COLUMNS
from tests.support import create_arrow_table

Rows = list[dict[str, Any]]

HOT_USER_ID = 5_000_000_000
USER_IDS = [*range(HOT_USER_ID + 1, HOT_USER_ID + 400), -7, 0]

CATEGORIES = [
    "Farmácia",
    "FARMÁCIA",
    "Farmacia",
    "farmácia",
    "Jogos",
    "Jogos ",
    "Mercado",
    "",
    "😀",
    "ｚ",
]
MERCHANTS = [
    "Loja Azul",
    "LOJA AZUL",
    "Bazar Ação",
    "",
    *(f"Quitanda {i}" for i in range(25)),
]
AMOUNTS = [
    "-25",
    "0",
    "0.01",
    "10",
    "10",
    "10.01",
    "25",
    "32",
    "50",
    "100",
    "500",
    "9000.55",
]
CASHBACKS = [
    "-1.00",
    "0.00",
    "0.01",
    "0.20",
    "0.50",
    "1.00",
    "2.00",
    "5.00",
    "19.99",
    "20.00",
    "70.00",
]
STATUSES = [
    "paid",
    "paid",
    "paid",
    "PAID",
    "failed",
    "Failed",
    "pending",
    "paid ",
    "",
    "refunded",
]
# Covers the day before the Unix epoch, a leap day, a year boundary, and New York's daylight saving time gap.
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 50),
    datetime(2024, 2, 29, 23, 55),
    datetime(2024, 3, 10, 1, 59),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 8, 24, 23, 58),
]
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0.000001,
    120,
    120.000001,
    600,
    600.000001,
    1800,
    1800.000001,
    3600,
    86_400,
    86_400.000001,
    604_800,
]


def generate_messy_tables(seed: int = 1) -> dict[str, Rows]:
    rng = random.Random(seed)
    users = [
        _generate_user(rng, user_id)
        for user_id in [*USER_IDS[20:], *rng.choices(USER_IDS, k=60), None, None]
    ]
    users += [_generate_user(rng, HOT_USER_ID) | {"telefone": "(11) 90000-0000"}] * 1800

    payments = [
        _generate_payment(rng, transaction_id) for transaction_id in range(9000)
    ]
    payments += [
        _generate_payment(rng, rng.randrange(9000)) for _ in range(300)
    ] + rng.choices(payments, k=300)
    hot_payment = {
        "user_id": HOT_USER_ID,
        "transaction_date": BASE_TIMESTAMPS[1],
        "product_amount": "10.00",
        "cashback": "0.03",
    }
    hot_payment |= {"transaction_id": 7, "merchant_name": "Loja Azul", "status": "paid"}
    payments += [_generate_payment(rng, 7) | hot_payment] * 3000
    rng.shuffle(payments)

    changed_user_ids = rng.choices(
        [HOT_USER_ID] * 800 + [*USER_IDS[:150], None], k=2500
    )
    changed_transaction_ids = rng.choices(
        [*range(8500, 9200), *[11] * 200, None], k=1500
    )
    reviewed_payments = [
        row
        for row in rng.choices(payments, k=1500)
        if row["transaction_id"] not in (None, 7)
    ]
    reviewed_payments += [hot_payment] * 3
    return {
        "raw_users": users,
        "raw_transactions": payments,
        "user_updates": _generate_change_feed(
            rng,
            [_generate_user(rng, user_id) for user_id in changed_user_ids],
            "id_usuario",
        ),
        "transaction_updates": _generate_change_feed(
            rng,
            [
                _generate_payment(rng, transaction_id)
                for transaction_id in changed_transaction_ids
            ],
            "transaction_id",
        ),
        "fraud_reviews": [
            {
                "review_id": review_id,
                "transaction_id": row["transaction_id"],
                "reviewed_at": (row["transaction_date"] or BASE_TIMESTAMPS[1])
                + rng.choice([1, 1, 2, -1]) * _random_time_offset(rng),
                "is_fraud": rng.choice([True, False, False, None]),
            }
            for review_id, row in enumerate(reviewed_payments)
        ],
        "refunds": [
            _generate_refund(rng, refund_id, payment)
            for refund_id, payment in enumerate(rng.choices(payments, k=1200))
        ],
        "loyalty_redemptions": _generate_redemptions(rng),
        "state_regions": [
            {
                "uf": code,
                "state_name": name,
                "macro_region": f"REGION {ord(code[0]) % 3}",
            }
            for name, code in STATE_CODES.items()
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, Rows], files: int = 3) -> str:
    """Write each input table as a directory of Parquet files. Tables missing from ``tables`` are written empty."""
    for table_name in TABLE_COLUMNS:
        for file_index in range(files):
            append_input_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def append_input_file(data_dir: Path, table_name: str, rows: Rows) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def _random_time_offset(rng: random.Random) -> timedelta:
    return timedelta(seconds=rng.choice(TIME_OFFSETS_SECONDS))


def _random_timestamp(rng: random.Random) -> datetime:
    start = (
        rng.choice(BASE_TIMESTAMPS)
        if rng.random() < 0.3
        else datetime(2024, 1, 1, 12) + timedelta(days=rng.randrange(610))
    )
    return start + _random_time_offset(rng) + _random_time_offset(rng)


def _inject_nulls(rng: random.Random, row: dict[str, Any]) -> dict[str, Any]:
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _generate_user(rng: random.Random, user_id: int | None) -> dict[str, Any]:
    local_number = f"9{rng.randrange(500):08d}"
    phones = [
        f"+55 11 {local_number}",
        f"550 11 {local_number}",
        f"011{local_number[1:]}",
        f"011{local_number}",
        f"11{local_number}",
        "n/a",
    ]
    profile = {
        "nome": rng.choice(["", "Zé ", "ZE", "Ana-Lúcia "])
        + "".join(rng.choices("abç", k=rng.randrange(7))),
        "email": rng.choice(
            [
                f"p{rng.randrange(400)}@example.test",
                f"P{rng.randrange(400)}@EXAMPLE.TEST",
                "",
                "none",
            ]
        ),
        "telefone": rng.choice(phones),
        "data_nascimento": rng.choice(
            [date(1900, 1, 1), date(2007, 3, 1), date(2000, 8, 23), date(2031, 1, 1)]
        ),
        "genero": rng.choice(["f", "FEM", "m", "Masc", "Feminino", "F ", ""]),
        "estado_civil": rng.choice(["solteiro/a", "CASADO/A", "viúvo/a/a"]),
        "ocupacao": rng.choice(["Autônomo", "Autonomo", "estudante"]),
        "faixa_renda": rng.choice(["Alta", "Média", "media", "baixa"]),
        "estado": rng.choice(
            [
                "SÃO PAULO",
                "São Paulo",
                "sp",
                " PARÁ",
                "PARAN",
                "Paraina",
                "Ceára",
                "Exterior",
                "?",
            ]
        ),
        "dispositivo": rng.choice(["android", "iOS"]),
        "data_ativacao": date(2023, 11, 1) + timedelta(days=rng.randrange(680)),
    }
    return _inject_nulls(rng, profile) | {"id_usuario": user_id}


def _generate_payment(rng: random.Random, transaction_id: int | None) -> dict[str, Any]:
    is_hot_user = rng.random() < 0.4
    payment = {
        "transaction_id": transaction_id,
        "user_id": (
            HOT_USER_ID
            if is_hot_user
            else rng.choice(USER_IDS[: rng.choice([30, 350])] + USER_IDS[-2:])
        ),
        "transaction_date": _random_timestamp(rng),
        "product_category": rng.choice(CATEGORIES),
        "product_name": rng.choice(['Monitor 24"', "Café, 2 unidades", "pão 😀"]),
        "merchant_name": (
            "Loja Azul" if is_hot_user and rng.random() < 0.8 else rng.choice(MERCHANTS)
        ),
        "payment_method": rng.choice(["pix", "PIX", "cartão", "boleto "]),
        "product_amount": Decimal(
            "10.00" if is_hot_user and rng.random() < 0.8 else rng.choice(AMOUNTS)
        ),
        "transaction_fee": rng.choice(["-0.30", "0.00", "0.32", "1.00", "3.00"]),
        "cashback": rng.choice(CASHBACKS),
        "loyalty_points": rng.randrange(-20, 100),
        "status": rng.choice(STATUSES),
    }
    return _inject_nulls(rng, payment)


def _generate_refund(
    rng: random.Random, refund_id: int, payment: dict[str, Any]
) -> dict[str, Any]:
    refund = {
        "transaction_id": rng.choice([payment["transaction_id"], None]),
        "user_id": payment["user_id"],
        "merchant_name": payment["merchant_name"],
        "refund_amount": rng.choice(
            [payment["product_amount"], Decimal(rng.choice(AMOUNTS))]
        ),
        "cashback_reversed": rng.choice(CASHBACKS),
    }
    refunded_at = (payment["transaction_date"] or BASE_TIMESTAMPS[1]) + rng.choice(
        [1, 1, 30, -1]
    ) * _random_time_offset(rng)
    return _inject_nulls(rng, refund) | {
        "refund_id": refund_id,
        "refunded_at": refunded_at,
    }


def _generate_redemptions(rng: random.Random) -> Rows:
    """Generate loyalty redemptions, including duplicates and some that exceed any user's points balance."""
    redemptions = [
        _inject_nulls(
            rng,
            {
                "user_id": user_id,
                "points": rng.choice([-5, 0, 1, 10, 40, 40, 150, 900]),
            },
        )
        | {"redemption_id": redemption_id, "redeemed_at": _random_timestamp(rng)}
        for redemption_id, user_id in enumerate(
            rng.choices([HOT_USER_ID] * 150 + USER_IDS, k=1500)
        )
    ]
    return redemptions + rng.choices(redemptions, k=100)


def _generate_change_feed(rng: random.Random, records: Rows, key_column: str) -> Rows:
    """Convert records to a change feed with deletes, frequent timestamp ties and duplicate events."""
    changes = []
    for update_id, record in enumerate(records):
        is_deleted = rng.random() < 0.15
        updated_at = rng.choice(
            [_random_timestamp(rng)] * 30 + [datetime(1900, 1, 1), datetime(1899, 5, 5)]
        )
        payload = {key_column: record[key_column]} if is_deleted else record
        changes.append(
            payload
            | {
                "update_id": update_id,
                "updated_at": updated_at,
                "is_deleted": is_deleted,
            }
        )
    changes += rng.choices(changes, k=len(changes) // 10)
    rng.shuffle(changes)
    return changes
