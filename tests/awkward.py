"""Generate a small dataset covering the edge cases that the input tables allow.

All data, including the malformed text, is synthetic. One loan accounts for a third of the tape and
one message for a third of the feed. Many months have no rate, and any field may be malformed.
"""

import datetime as dt
import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from paydown.schemas import NUMERIC_FEATURES, RAW_FIELDS, RAW_POSITIONS, WIDE_FIELDS

SKEWED_LOAN_ID = "000000000030"

_EDGE_CASE_LOAN_IDS = ("", " 7", "a", "Z", "é", "～", "\U0001f3e0")
_EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "1d",
        "2f",
        "0x1p3",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "12,5",
        "\t5",
        "5\n",
    ),
    *(
        ".",
        "1e",
        "1 2",
        "--1",
        "８０",
        "0",
        "-1",
        "-0.1",
        "999",
        " 6.25 ",
        "+.5e1",
        "70.",
    ),
)
_EDGE_CASE_MONTHS = (
    *(
        None,
        "",
        "132023",
        "002023",
        "02023",
        "2023",
        "MAR-23",
        " 12023",
        "-12023",
        "12023 ",
    ),
    *(
        "011677",
        "012262",
        "12023\n",
        "０12023",
        "12023",
        "03202401",
        "042023x",
        "122021",
    ),
)
_EDGE_CASE_DATES = (
    *(None, "", "2023-02-30", "31/12/2022", "44927", "2023-1-5", "2023-01-05T10:00:00"),
    *("2023-01-05 24:00:00", "2/29/23", "1/5/202"),
    *(" 2023-03-06 ", "2023-04-03 16:00:00", "2/29/24"),
)
_EDGE_CASE_VALUES = {
    "loan_id": (None,),
    "act_period": _EDGE_CASE_MONTHS,
    "zb_dte": _EDGE_CASE_MONTHS,
    "product": (None, "frm", "fRm", "FRM ", "ARM"),
    "zero_bal_code": (None, "", "1", "011", " 01", "03"),
    "state": (None, "", "ca", "TX ", 'a,"b', "x_y"),
    "purpose": (None, "U"),
    "channel": (None, "r"),
}
_QUOTE_COLUMNS = [
    f"fncl_{coupon}" for coupon in "2_5 3 3_5 4 4_5 5 5_5 6 6_5 7".split()
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write all seven input tables."""
    rng = Random(seed)
    tape = _generate_loan_tape(rng)
    tables = {
        "loan_tape": tape,
        "tape_updates": _generate_tape_updates(rng, tape),
        "tape_lines": _generate_tape_lines(rng, tape),
        "price_quotes": _generate_price_quotes(rng),
        "price_lines": _generate_price_lines(rng),
        "market_rates": _generate_market_rates(rng),
        "model_terms": _generate_model_terms(rng),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(pa.Table.from_pylist(shuffled), folder / f"{name}.parquet")


def _format_mmyyyy(month_offset: int) -> str:
    return f"{month_offset % 12 + 1:02}{2022 + month_offset // 12}"


def _generate_loan_month(
    rng: Random, loan_id: str, month_offset: int, payoff_probability: float
) -> dict:
    loan_rng = Random(loan_id)
    balance = loan_rng.randrange(80, 600) * 1000
    is_terminated = rng.random() < payoff_probability
    row = {
        "loan_id": loan_id,
        "act_period": _format_mmyyyy(month_offset),
        "channel": loan_rng.choice("BCR"),
        "orig_rate": str(loan_rng.randrange(28, 58) / 8),
        "orig_upb": str(balance),
        "current_upb": (
            "0.00" if is_terminated else f"{balance - 317.31 * month_offset:.2f}"
        ),
        "orig_term": "360",
        "oltv": str(loan_rng.choice((55, 60, 70, 80, 80, 80, 80, 90, 97, 100, 200))),
        "dti": str(loan_rng.randrange(15, 50)),
        "cscore_b": str(loan_rng.randrange(620, 830)),
        "purpose": loan_rng.choice("CPR"),
        "state": loan_rng.choice(("CA", "CA", "NY", "TX", "WA")),
        "product": "FRM",
        "zero_bal_code": rng.choice(("01", "01", "1", "03")) if is_terminated else None,
        "zb_dte": (
            _format_mmyyyy(month_offset - (rng.random() < 0.1))
            if is_terminated
            else None
        ),
    }
    for name in RAW_FIELDS:
        if rng.random() < 0.02:
            row[name] = rng.choice(_EDGE_CASE_VALUES.get(name, _EDGE_CASE_NUMBERS))
    return row


def _generate_loan_tape(rng: Random) -> list[dict]:
    rows = []
    for loan_id in (
        *(f"{number:012}" for number in range(1, 120, 2)),
        *_EDGE_CASE_LOAN_IDS,
    ):
        first_month = rng.randrange(44)
        for month in range(first_month, min(first_month + rng.randrange(1, 50), 50)):
            n_copies = rng.choices((0, 1, 2), (1, 12, 1))[0]
            rows += [
                _generate_loan_month(rng, loan_id, month, 0.06) for _ in range(n_copies)
            ]
    skewed_rows = [
        _generate_loan_month(rng, SKEWED_LOAN_ID, min(n, 30), 0)
        for n in rng.choices(range(45), k=600)
    ]
    for month in (4, 30):
        payoff = {
            "zero_bal_code": "01",
            "zb_dte": _format_mmyyyy(month),
            "act_period": _format_mmyyyy(month),
        }
        skewed_rows.insert(
            400, skewed_rows[0] | payoff | {"loan_id": SKEWED_LOAN_ID, "product": "FRM"}
        )
    rows += [row | {"orig_rate": "6.125"} for row in skewed_rows]
    quarters = ("2022Q1", "2022Q1", "2022Q2", "2023Q4", "2024Q2", "stray")
    return [
        {"row_id": 3 * index - 50, **row, "file_quarter": rng.choice(quarters)}
        for index, row in enumerate(rows)
    ]


def _generate_tape_updates(rng: Random, tape: list[dict]) -> list[dict]:
    def generate_message(update_id: int) -> dict:
        loan_id = rng.choice(tape)["loan_id"] or "unknown"
        time_offset = dt.timedelta(hours=5 * rng.randrange(20))
        wide_fields = dict.fromkeys(WIDE_FIELDS, "1") | {
            "servicer": rng.choice((None, "North", "n" * 3000)),
            "curr_rate": rng.choice(_EDGE_CASE_NUMBERS),
            "orig_date": rng.choice(
                ("202203", "032022", "202213", "2022-03", "167712", None)
            ),
            "matr_dt": rng.choice(("205201", "226112", "226201", "20521", "205201 ")),
        }
        return {
            "update_id": update_id,
            "sent_at": dt.datetime(2026, 4, 1, tzinfo=dt.UTC) + time_offset,
            **_generate_loan_month(rng, loan_id, rng.randrange(20, 52), 0.05),
            **wide_fields,
        }

    messages = [
        generate_message(update_id) for update_id in rng.sample(range(10_000), 300)
    ]
    return messages + rng.sample(messages, 20) + messages[:1] * 160


def _generate_tape_lines(rng: Random, tape: list[dict]) -> list[dict]:
    company_names = (
        *(
            "Plain",
            "Plain",
            "Plain",
            "Sø & Co",
            '"A|B"',
            '"A ""x"" | B"',
            'The "X" Trust',
            '""',
        ),
        *(
            '"never closed',
            '"closed" early',
            '"""',
            "x" * 9000,
            '"' + '|""' * 9000 + '"',
        ),
    )
    lines = [("2022Q3.csv", text) for text in ("", "   ", '"broken')]
    for row in tape:
        fields = [""] * 60
        for name, position in RAW_POSITIONS.items():
            text = (row[name] or rng.choice(("", "NA", "null", "na"))).replace("\n", "")
            fields[position] = f'"{text}"' if rng.random() < 0.02 else text
        fields[4] = rng.choice(company_names) if rng.random() < 0.2 else "Plain"
        line = "|".join(fields[: rng.choices((60, 45, 44, 3, 0), (60, 2, 1, 1, 1))[0]])
        file_name = rng.choices(
            ("2022Q1.csv", "2022Q2.csv", "2023Q4.csv", "2022Q4.csv.tmp")
        )[0]
        lines += [(file_name, line)] * rng.choices((1, 2), (30, 1))[0]
    return [
        {"line_id": 2 * index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(lines)
    ]


def _generate_quote_date(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_EDGE_CASE_DATES)
    day = dt.date(2021, 12, 1) + dt.timedelta(days=rng.randrange(1500))
    day = day.replace(month=6, day=1) if day.month == 7 else day
    return rng.choice(
        (f"{day}", f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%y}")
    )


def _generate_price_quotes(rng: Random) -> list[dict]:
    def generate_price() -> float | None:
        invalid_price = rng.choice((None, None, math.nan, math.inf))
        return invalid_price if rng.random() < 0.3 else rng.uniform(90, 110)

    quotes = [
        {"quote_id": quote_id, "quote_date": _generate_quote_date(rng)}
        | {name: generate_price() for name in _QUOTE_COLUMNS}
        | {"fncl_4": 100.0, "fncl_5": rng.choice((0.0, 0.0, 0.0, -2.0, 64.0))}
        for quote_id in range(150)
    ]
    return quotes + quotes[:10]


def _generate_price_lines(rng: Random) -> list[dict]:
    headers = {
        "plain.csv": "Date,FNCL 5.5 ALL Mtge,FNCL_6,FNCL 6.5 ALL Mtge,FNCL 4 ALL Mtge",
        "repeated 100%+.csv": "FNCL_5,Date,FNCL 5 ALL Mtge,Date,FNCL_4_5,FNCL_4_5, FNCL_7",
        "undated.csv": "date,FNCL_5",
        "blank_header.csv": "",
        "headless.csv": None,
    }
    lines = []
    for file_name, header in headers.items():
        file_lines = [header, "Date,FNCL_3"]
        for _ in range(120):
            cells = [
                (
                    _generate_quote_date(rng)
                    if "ate" in column_name
                    else f"{rng.uniform(90, 110):.4f}"
                )
                for column_name in (header or "Date,FNCL_3").split(",")
            ]
            cells[rng.randrange(len(cells))] = rng.choice(
                (cells[-1], *_EDGE_CASE_NUMBERS[:9])
            )
            truncated_cells = cells[: rng.choices((9, 2, 0), (9, 1, 1))[0]]
            file_lines += [
                ",".join(cell or "" for cell in truncated_cells)
            ] * rng.choices((1, 2), (9, 1))[0]
        lines += [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(file_lines, start=1)
            if text is not None
        ]
    return lines


def _generate_market_rates(rng: Random) -> list[dict]:
    rates = {
        f"{year}-{month:02}": rng.randrange(24, 60) / 8
        for year in (2022, 2023, 2025)
        for month in range(1, 13)
        if rng.random() < 0.6
    }
    rates |= {"2022-01": None, "2023-01": math.nan, "2023-02": None, "2023-05": 0.0}
    rates |= {
        "2024-12": 5.0,
        "2024-1": 9.0,
        "2024-13": 9.0,
        "soon": 9.0,
        "2024-02-01": 9.0,
    }
    return [{"year_month": month, "market_rate": rate} for month, rate in rates.items()]


def _generate_model_terms(rng: Random) -> list[dict]:
    scales = {
        "fico": 700,
        "fico_x_incentive": 1000,
        "ltv": 80,
        "current_ltv": 80,
        "is_summer": 0,
    }
    dummy_features = (
        "state_CA",
        "state_TX ",
        "state_",
        "state_x_y",
        "state_ZZ",
        "purpose_P",
        "channel_r",
    )
    models = {
        "monthly": (-3.5, (*NUMERIC_FEATURES, *dummy_features, "orig_rate", "state")),
        "balanced": (-0.3, (*NUMERIC_FEATURES, *dummy_features)),
        "compact": (-4.0, ("refi_incentive", "seasoning_ramp", "is_summer", "ltv")),
        "flat": (-1.0, ()),
    }
    terms = []
    for name, (intercept, features) in models.items():
        terms.append((name, "intercept", 0.5, 0.5, intercept))
        for feature in features:
            scale = float(scales.get(feature, 20))
            terms.append(
                (name, feature, rng.uniform(0, 1), scale, rng.randrange(-4, 5) / 10)
            )
    columns = ("model_name", "feature", "feature_mean", "feature_std", "coefficient")
    return [dict(zip(columns, term, strict=True)) for term in terms]
