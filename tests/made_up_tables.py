"""Generate a directory of synthetic tables with deliberately malformed, extreme and duplicate values."""

import csv
import io
import math
import random
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import utc

TEXTS = [
    None,
    "",
    " ",
    "vor",
    "Vor",
    "vor ",
    "é",
    "é",
    "～",
    "\U0001f6f8",
    'a "b"',
    "a,b",
    "#x",
    "NA",
    "007",
]
NOTES = [
    *TEXTS,
    "\\",
    '\\"',
    '"',
    '""',
    '",',
    "\tx\t",
    "null",
    "ends in \\",
    "x" * 50_000,
]
NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-0.0",
    "0e5",
    "1e-400",
    "45.",
    ".5",
    ".",
    "+3",
    "-7",
    " 8 ",
    "\t9",
    "1e3",
    "1E+2",
    "1e",
    "2d",
    "2.5F",
    "0x1p3",
    "1_000",
    "41,5",
    "5 min",
    "NaN",
    "nan",
    "inf",
    "-INFINITY",
    "infd",
    "1e999",
    "−4",
    "٣",
    "null",
]
TIMES = [
    None,
    "",
    "1/1/2000 0:00",
    "01/01/2000 00:00",
    "3/5/2001 24:00",
    "2/29/2000 1:00",
    "2/29/1900 1:00",
    "02/30/2001 10:00",
    "13/1/2001 1:00",
    "0/0/2001 0:00",
    "99/99/2001 99:99",
    "1/1/2001 1:60",
    "1/1/2001 1:5",
    "001/1/2001 1:00",
    "1/1/01 1:00",
    "1/1/2001 1:00:30",
    "1/1/2001",
    "2001-01-01 01:00:00",
    "2001-1-1 01:00:00",
    " 1/1/2001 1:00",
    "1/1/2001 1:00 ",
    "1/1/2001  1:00",
    "١/١/2001 1:00",
    "10/10/1582 12:00",
    "1/2/0001 0:00",
    "12/30/9999 23:59",
    "3/14/2021 2:30",
    "12/31/1969 23:59",
    "soon",
]
LABELS = [None, "", "-1", "10", "3.0", "x", " 3 ", "+3", "03", "2147483648"]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -0.1,
    90.0,
    -180.0,
    180.0,
    200.0,
    1e6,
]
IDS = [-(2**63), 2**63 - 1, -1, 0, 7]
TIMESTAMPS = [
    utc(text)
    for text in (
        "1969-12-31 20:00",
        "1974-12-31 12:00",
        "2019-12-31 12:00",
        "2023-12-31 12:00",
    )
]
SHAPES = ["glow", "ring", "orb", "wedge"]
HEADER = "id,datetime,state,shape,duration,latitude,longitude,note"

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()


class _DataGenerator(random.Random):
    def rarely(self, edge_cases: Sequence, default: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def moment(self) -> object:
        """Return a timestamp, usually on a 30-minute grid so that many tie or differ by exactly the gap threshold."""
        offset = timedelta(
            minutes=30 * self.randrange(200),
            microseconds=self.rarely([1, -1, 500_000], 0),
        )
        return self.choice(TIMESTAMPS) + offset

    def degrees(self) -> float:
        """Return a coordinate, usually on a half-degree grid so that many distances tie or equal a radius exactly."""
        return self.rarely([self.uniform(-4, 4)], self.randrange(-8, 9) / 2)

    def raw(self) -> dict:
        valid_time = f"{self.randint(1, 12)}/{self.randint(1, 3)}/{self.randint(1968, 1972)} {self.randrange(24)}:00"
        return {
            "id": self.rarely(IDS, self.randrange(5000)),
            "datetime": self.rarely(TIMES, valid_time),
            "state": self.rarely(TEXTS, self.choice(["vor", "zuq"])),
            "shape": self.rarely(TEXTS, self.choice(SHAPES)),
            "duration": self.rarely(NUMBERS, str(self.randint(1, 600))),
            "latitude": self.rarely(NUMBERS, str(self.degrees())),
            "longitude": self.rarely(NUMBERS, str(self.degrees())),
            "note": self.rarely(NOTES, "plain"),
            "received_at": self.choice(TIMESTAMPS)
            + timedelta(hours=self.choice([0, 12])),
        }

    def typed(self) -> dict:
        raw = self.raw()
        return {
            "id": raw["id"],
            "ts": self.rarely([None], self.moment()),
            "state": raw["state"],
            "shape": raw["shape"],
            "duration": self.rarely(DOUBLES, self.expovariate(0.01)),
            "latitude": self.rarely(DOUBLES, self.degrees()),
            "longitude": self.rarely(DOUBLES, self.degrees()),
            "received_at": self.moment(),
        }

    def labeled(self) -> dict:
        raw, label = self.raw(), str(self.randrange(9))
        base_fields = {
            name: raw[name]
            for name in ("id", "state", "shape", "duration", "latitude", "longitude")
        }
        gap = self.rarely(NUMBERS, str(10.0 ** self.randrange(5)))
        return {
            **base_fields,
            "gap_minutes": gap,
            "prediction": label,
            "label": self.rarely(LABELS, label),
        }

    def line(self) -> dict:
        fields = [*self.raw().values()][: self.rarely([2, 5, 9], 8)]
        file_name = self.choice(
            ["mixed.csv", "whole.csv", f"short_{self.randrange(600)}.csv"]
        )
        if file_name == "whole.csv":
            fields = [
                self.randrange(99),
                "",
                "NA",
                "null",
                " +5 ",
                "Infinity",
                str(2**63),
            ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        return {
            "file_name": file_name,
            "line": self.rarely(
                ["", "  ", "\t", ",", "#1,x", HEADER], buffer.getvalue()
            ),
        }

    def features(self) -> dict:
        return {
            name: self.rarely([*DOUBLES, 1e300], self.gauss(1, 2))
            for name in ("col1", "col2", "col3")
        }

    def crowded(self, row_factory: Callable[[], dict], n_rows: int) -> list[dict]:
        """Generate skewed data in which a third of the rows duplicate one typical row."""
        generated_rows = [row_factory() for _ in range(n_rows - n_rows // 3)]
        typical_rows = [
            row
            for row in generated_rows
            if not {*row.values()} & {*NUMBERS, *TIMES, *DOUBLES, *LABELS}
        ]
        all_rows = generated_rows + typical_rows[:1] * (n_rows // 3)
        self.shuffle(all_rows)
        return all_rows

    def centroids(self) -> list[dict]:
        """Generate centroids for each model, including a duplicate and a distant one whose cluster stays empty."""
        records = []
        for model, k in {
            "archive": 10,
            "current": 10,
            "coarse": 4,
            "fine": 70,
            "finest": 100,
        }.items():
            centres = [
                [float(self.randint(-4, 4)), float(self.randint(-4, 4))]
                for _ in range(k - 2)
            ]
            centres += [centres[0], [-1e4, -1e4]]
            records += [
                {"model": model, "label": label, "centroid": centre}
                for label, centre in enumerate(centres)
            ]
        self.shuffle(records)
        return records

    def network(self, model: str, hidden_size: int) -> dict:
        return {
            "model": model,
            "layers": [3, hidden_size, 10],
            "weights": [self.gauss(0, 1) for _ in range(14 * hidden_size + 10)],
            "shapes": self.sample([*SHAPES, "é", "a,b"], 5),
            "duration_std": self.uniform(100, 200),
            "gap_std": self.uniform(100, 200),
        }


def _table(records: list[dict], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(records, pa.schema(types))


def write(output_dir: Path, n_rows: int, seed: int = 1) -> str:
    """Write all tables as Parquet, with ``n_rows`` controlling the size of all but the saved-model tables."""
    generator = _DataGenerator(seed)
    category_types = dict.fromkeys(("state", "shape"), _TEXT)
    measures = ("duration", "latitude", "longitude")
    raw_types = {**category_types, **dict.fromkeys(measures, _TEXT)}
    parsed_types = {**category_types, **dict.fromkeys(measures, _DOUBLE)}
    raw, typed, labeled, lines, features = (
        generator.crowded(row_factory, n_rows)
        for row_factory in (
            generator.raw,
            generator.typed,
            generator.labeled,
            generator.line,
            generator.features,
        )
    )
    lines = [{"line_id": index, **row} for index, row in enumerate(lines)]
    features = [
        {"row_id": 1000 - 3 * index, **row} for index, row in enumerate(features[::2])
    ]
    tables = {
        "raw_observations": _table(
            raw, id=_LONG, datetime=_TEXT, **raw_types, note=_TEXT, received_at=_TIME
        ),
        "typed_observations": _table(
            typed, id=_LONG, ts=_TIME, **parsed_types, received_at=_TIME
        ),
        "labeled_observations": _table(
            labeled,
            id=_LONG,
            **raw_types,
            gap_minutes=_TEXT,
            prediction=_TEXT,
            label=_TEXT,
        ),
        "observation_lines": _table(lines, line_id=_LONG, file_name=_TEXT, line=_TEXT),
        "feature_rows": _table(
            features, row_id=_LONG, col1=_DOUBLE, col2=_DOUBLE, col3=_DOUBLE
        ),
        "saved_centroids": _table(
            generator.centroids(),
            model=_TEXT,
            label=pa.int32(),
            centroid=pa.list_(_DOUBLE),
        ),
        "saved_networks": _table(
            [
                generator.network("live", 6),
                generator.network("retired", 6),
                generator.network("wide", 12),
            ],
            model=_TEXT,
            layers=pa.list_(pa.int32()),
            weights=pa.list_(_DOUBLE),
            shapes=pa.list_(_TEXT),
            duration_std=_DOUBLE,
            gap_std=_DOUBLE,
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
