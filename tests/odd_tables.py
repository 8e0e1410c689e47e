"""Small synthetic input tables in which nearly every value is an edge case."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from hingeworks.queries.sql_parts import (
    BIN_EDGES,
    FILE_COLUMNS,
    FLAGS,
    CODE_LIST_COLUMNS,
)
from tests.made_up import START_TIME, STAY_HEADER, make_stay_file_rows, stay_line
from tests.support import table

IDS = ["1", "01", "2", "3", "4", "5", "6", "", "99999999999999999999"]
CODES = ["a", "A", "b", " b", "ñ", "Ñ", "zero", "unknown", " ", ""]


def write_edge_case_tables(spark: SparkSession, folder: Path, seed: int = 0) -> str:
    for name, rows in _generate_edge_case_rows(random.Random(seed)).items():
        pq.write_table(table(spark, name, rows).toArrow(), folder / f"{name}.parquet")
    return str(folder)


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    def pick(*values):
        return rng.choice(values)

    def make_text():
        fragments = [
            "Spam",
            "spam",
            "=20",
            "\r\n",
            *"É😀  \t\x0b\xa0\N{LINE SEPARATOR}",
        ]
        return pick(None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 9)

    def make_timestamp():
        return START_TIME + timedelta(
            days=pick(0, 0, 1, 31), microseconds=pick(-1, 0, 1)
        )

    def make_patient():
        values = {
            flag: pick(None, 0, 0, 0, 1, 1, 1, 2, pick(-1, 99, 100, 101))
            for flag in FLAGS
        }
        for name, edges in BIN_EDGES.items():
            extremes = (
                [math.nan, -0.0, 1e300]
                if FILE_COLUMNS[name] == "DOUBLE"
                else [2**31 - 1]
            )
            values[name] = pick(
                None, -9999, *edges, *(edge - 1 for edge in edges), *extremes
            )
        for name in CODE_LIST_COLUMNS:
            values[name] = pick(
                None, *[";".join(rng.choices(CODES, k=rng.randrange(6)))] * 5
            )
        return {"hospital_id": pick(None, 1, 2), **values}

    def make_stay(stay_id):
        return {
            "stay_id": stay_id,
            "stay_days": pick(None, -1, 11, 12, 42, 69, 70),
            **make_patient(),
        }

    def make_message(message_id):
        arrived_at = make_timestamp()
        delay = timedelta(
            hours=pick(0, 1, 24, -9000, 500_000), microseconds=pick(-1, 0, 1)
        )
        return {
            "message_id": message_id,
            "mailbox": pick(None, "", "box"),
            "sent_at": pick(None, *[arrived_at - delay] * 5),
            "arrived_at": arrived_at,
            "content": make_text(),
        }

    def make_file_name(n):
        stem = pick(
            "TRAIN_{}",
            "TRAIN_{} (2)",
            "TRAIN_7/TRAIN_{}",
            "TRAIN_{}/x",
            "train_{}",
            "a",
        )
        return f"f{n}/{stem.format(pick(*IDS, '8'))}.eml"

    def make_label_line():
        label = pick(*"0101١", "+1", "-0", "1,x", "2", " 1", "1.0", "", "2147483648")
        return pick("", "3;1", *[f"{pick(*IDS, ' 1', '9')},{label}"] * 9)

    def make_export_line():
        line = stay_line(make_stay(pick(None, 1, 2, 1000, 1001, 2**40)))
        malformed = (
            line[:30],
            line.replace('"', ""),
            line.replace(".", ","),
            f"9{'9' * 19}{line}",
        )
        return pick("", STAY_HEADER, line.replace("NA", ""), *malformed, *[line] * 9)

    def make_weights(count):
        return [rng.randrange(-2, 3) / 1024 for _ in range(count)]

    def make_noise(count):
        return [rng.gauss() for _ in range(count)]

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 3) + rows[:1] * 20

    vectors = {
        "a": make_noise(100),
        "b": make_noise(100),
        " b": make_noise(100),
        "zero": [0.0] * 100,
    }
    vectors["ñ"] = vectors["a"]
    return {
        "mail_files": [
            {
                "file_name": make_file_name(n),
                "content": make_text(),
                "mailbox": pick("", "a", "b"),
                "modified_at": make_timestamp(),
            }
            for n in range(80)
        ],
        "label_lines": [
            {"line_no": 500 - 3 * n, "line": make_label_line()} for n in range(60)
        ],
        "mail_arrivals": add_duplicates([make_message(n) for n in range(80)]),
        "spam_models": [
            {"model_id": n, "intercept": 0.0, "weights": make_weights(1000)}
            for n in (7, -1)
        ],
        "tuning_scores": add_duplicates(
            [
                {
                    "sample_id": n,
                    "run_id": pick(1, 1, 1, 2, n),
                    "candidate": pick(0, 1),
                    "fold": pick(0, 1),
                    "margin": pick(
                        None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, 1e-300
                    ),
                    "label": pick(None, 0, 0, 1, 1, 2),
                }
                for n in range(200)
            ]
        ),
        "stays": [
            {
                **make_stay(n),
                "discharged_at": pick(
                    None, make_timestamp(), make_timestamp() - timedelta(days=365)
                ),
            }
            for n in range(120)
        ],
        "stay_file_lines": [
            line
            for name, count in {
                "é b.csv": 40,
                "z.csv": 40,
                "one.csv": 1,
                "none.csv": 0,
            }.items()
            for line in make_stay_file_rows(
                name, [make_export_line() for _ in range(count)]
            )
        ],
        "admissions": add_duplicates(
            [
                {
                    "event_id": n,
                    "stay_id": rng.randrange(20),
                    "recorded_at": pick(None, make_timestamp()),
                    "arrived_at": make_timestamp(),
                    **make_patient(),
                }
                for n in range(80)
            ]
        ),
        "stay_forecasts": add_duplicates(
            [
                {
                    "forecast_id": n,
                    "stay_id": pick(None, 999, *range(12)),
                    "forecaster": pick("", "ward", "ward"),
                    "predicted_class": pick(None, -1, 0, 1, 3, 9),
                    "forecast_at": make_timestamp(),
                }
                for n in range(80)
            ]
        ),
        "code_vectors": [
            {"list_name": name, "code": code, "embedding": vector}
            for name in (*CODE_LIST_COLUMNS[:-1], "retired_list")
            for code, vector in vectors.items()
        ],
        "stay_models": [
            {
                "model_id": n,
                "intercepts": make_noise(4),
                "weights": [make_noise(922) for _ in range(4)],
            }
            for n in (5, 2)
        ],
        "documents": [{"doc_id": n, "text": make_text()} for n in range(40)],
        "labels": [
            {"doc_id": n, "quality": pick(None, 0, 0, 1, 1, 2)} for n in range(5, 50)
        ],
    }
