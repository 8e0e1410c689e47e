"""Synthetic samples, mail and patient records with a learnable signal, for use in tests."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa

from hingeworks.queries.sql_parts import FILE_COLUMNS

NUM_FEATURES = 12
START_TIME = datetime(2026, 1, 1, tzinfo=UTC)
STAY_HEADER = ";".join(FILE_COLUMNS)


def generate_counts_and_labels(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate sparse count features and noisy labels.

    The last feature is a nonzero constant and the one before it is always zero.
    """
    rng = np.random.default_rng(count)
    features = rng.poisson(
        np.linspace(0.1, 2, NUM_FEATURES), (count, NUM_FEATURES)
    ).astype(float)
    features[:, -2:] = 0, 3
    signal = features @ rng.normal(size=NUM_FEATURES) + rng.normal(size=count)
    return features, (signal > np.quantile(signal, 0.6)).astype(int)


def make_sample_table(features: np.ndarray, labels: np.ndarray, parts=None) -> pa.Table:
    sparse_type = pa.struct(
        {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}
    )
    vectors = [
        {"indices": np.flatnonzero(row), "values": row[row != 0]} for row in features
    ]
    return pa.table(
        {
            "part": pa.array(
                np.zeros(len(labels), int) if parts is None else parts, pa.int32()
            ),
            "label": pa.array(labels, pa.int32()),
            "features": pa.array(vectors, sparse_type),
        }
    )


def generate_mail(count: int) -> tuple[list[dict], list[dict]]:
    """Generate ``mail_files`` and ``label_lines`` rows.

    Odd-numbered messages are spam and use prize-related words.
    """
    rng = random.Random(count)
    topics = ["agenda", "minutes", "lunch"], ["prize", "winner", "offer"]
    files = [
        {
            "file_name": f"box{n % 3}/TRAIN_{n}.eml",
            "content": " ".join(rng.choices([*topics[n % 2], "the", "and"], k=12)),
            "mailbox": f"box{n % 3}",
        }
        for n in range(count)
    ]
    return files, [{"line_no": n + 1, "line": f"{n},{n % 2}"} for n in range(count)]


def write_mail(base_dir: Path, files: list[dict], label_lines: list[dict]) -> None:
    """Write the ``mail`` directory and the ``labels`` file under ``base_dir``."""
    for file in files:
        path = base_dir / "mail" / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["content"])
    (base_dir / "labels").write_text("\n".join(row["line"] for row in label_lines))


def stays(count: int) -> list[dict]:
    """Generate ``stays`` rows with discharge dates one day apart.

    The first primary diagnosis determines the length-of-stay class.
    """
    rng = random.Random(count)
    return [
        {
            "stay_id": n,
            "hospital_id": n % 3,
            "discharged_at": START_TIME + timedelta(days=n),
            "stay_days": [5, 20, 50, 90][n % 4],
            "hemoglobin": rng.choice([None, 10.5, 13.0]),
            "barthel": rng.randrange(101),
            "dementia": rng.choice([None, 0, 1]),
            "constipation": rng.randrange(2),
            "deafness": 0,
            "visual_impairment": rng.randrange(2),
            "primary_diagnoses": f"D{n % 4};X{rng.randrange(3)}",
            "secondary_diagnoses": ";".join(rng.choices("ABCDEF", k=rng.randrange(5))),
            "external_causes": f"rare{n}",
        }
        for n in range(count)
    ]


def stay_line(stay: dict) -> str:
    cells = (stay.get(name) for name in FILE_COLUMNS)
    quoted = (f'"{cell}"' if isinstance(cell, str) else cell for cell in cells)
    return ";".join("NA" if cell is None else str(cell) for cell in quoted)


def make_stay_file_rows(
    file_name: str, lines: list[str], exported_at: datetime = START_TIME
) -> list[dict]:
    """Build the ``stay_file_lines`` rows for one file, including its header."""
    return [
        {"file_name": file_name, "line_no": n, "line": line, "exported_at": exported_at}
        for n, line in enumerate([STAY_HEADER, *lines], 1)
    ]
