"""Small input tables covering edge cases. All names, errors and malformed CSV lines are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from gridform.sources.schemas import SCHEMAS

NAN = float("nan")
SEASONS = (2017, 2018, 2019, 2020, 2023, 2024, 2025, 2026)

# The last two sort one way by code point and the other way in UTF-16.
DRIVERS = [
    "Ann",
    "ann",
    "Ann ",
    'Bo "B" Lee',
    "Cy, Jr.",
    "Zoë",
    "Zoe\u0308",
    "D/E",
    "\uff21",
    "\U0001f3ce",
]
TEAMS = ["Privateer", "Privateer", "Privateer", "Red, Ltd.", "Équipe", " Blue"]
STATUSES = ["Finished"] * 3 + [
    "+1 Lap",
    "ENGINE",
    "Gearbox",
    "Water leak",
    "Spun off",
    "Debris",
    "debris",
    "",
    None,
]
LAP_TIMES = [
    "0 days 00:01:31.471000",
    "0 days 00:01:09.5",
    "0 days 00:01:40",
    "12 days 23:59:59.999999",
    "0 days 00:01:61",
    "0 days 00:01:31.4710001",
    "0 days 00:01:05\n",
    "NaT",
    "",
    None,
]
LAP_MICROS = [None, None, 91_471_000, 69_500_001, 100_000_000]
EVENT_FORMATS = [
    "conventional",
    "conventional",
    "sprint",
    "SPRINT_qualifying",
    "Sprint",
    "testing",
    "Testing",
    None,
]
ERRORS = [None] * 20 + [
    "Timed out\n  twice",
    "9 calls/h",
    "9 CALLS/H",
    "Bad deLIMITer",
    "",
]
EDGE_CASE_NUMBERS = ["NC", "4f", "1e1", "inf", "-1e999"]
CSV_HEADER = [
    "FullName",
    "TeamName",
    "Position",
    "GridPosition",
    "Q1",
    "Q2",
    "Q3",
    "Status",
    "Points",
    "EventName",
]


def write_rows(
    data_dir: Path, table: str, rows: list[dict], part: str = "part-0"
) -> None:
    """Write rows to a Parquet part file of a table, filling missing fields with null."""
    schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in SCHEMAS[table]]
    )
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), path / ".arriving")
    (path / ".arriving").rename(path / f"{part}.parquet")


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables, creating an empty table for any not provided."""
    for table in SCHEMAS:
        write_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables, adding duplicates and randomizing row order in all but `season_files`."""
    generator = _DataGenerator(seed)
    tables = {
        "race_results": generator.results("finish_pos", 0.9),
        "quali_results": generator.results("quali_pos", 0.7),
        "sprint_results": generator.results("finish_pos", 0.3),
        "event_schedule": generator.schedule(),
        "session_fetches": generator.fetches(),
        "live_sessions": generator.snapshots(),
        "forecasts": generator.forecasts(),
    }
    for rows in tables.values():
        rows.extend(generator.choices(rows, k=len(rows) // 8))
        generator.shuffle(rows)
    return tables | {"season_files": generator.files()}


class _DataGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.ids = count(2**40)
        self.events = [
            {
                "series_id": 2**33 + series,
                "season": season,
                "round_no": round_no,
                "event_name": f"{track} {series}",
            }
            for series in range(4)
            for season in SEASONS
            for round_no, track in zip(
                (1, 2, 2, 3), self.sample(["Zeta", "alpha", "Mid, East", "Ås"], 4)
            )
        ]
        self.fields = [
            [self.entrant() for _ in range(self.randint(2, 9))] for _ in self.events
        ]

    def entrant(self) -> dict:
        return {
            "driver": self.choice(DRIVERS * 3 + ["", None]),
            "team": self.choice(TEAMS * 5 + ["", None]),
        }

    def position(self) -> float | None:
        return self.choice([0.0, 1.0, 2.0, 3.0, 5.0, 5.5, 6.0, 11.0, 25.0, NAN, None])

    def outcome(self) -> dict:
        points = self.choice([0.0, 0.0, 0.5, 8.0, 12.5, 25.0, NAN, None])
        return {
            "grid_pos": self.position(),
            "status": self.choice(STATUSES),
            "points": points,
        }

    def instant(self, year: int = 2025) -> datetime:
        return datetime(year, self.choice([3, 7, 9]), 1, tzinfo=UTC)

    def entries(self, entrants: list[dict]) -> list | None:
        entries = [
            {**entrant, "pos": self.position(), **self.outcome()}
            | {
                lap_col: self.choice(LAP_MICROS)
                for lap_col in ("q1_us", "q2_us", "q3_us")
            }
            for entrant in self.choices(entrants, k=len(entrants))
        ]
        return self.choice(
            [entries] * 6
            + [[*entries, None], [{"driver": "", "team": "Privateer"}], [], None]
        )

    def results(self, position_col: str, event_fraction: float) -> list[dict]:
        rows = []
        for event, entrants in zip(self.events, self.fields, strict=True):
            if self.random() > event_fraction:
                continue
            lap_times = LAP_TIMES if self.random() < 0.8 else [None]
            for entrant in [*entrants, self.choice(entrants)]:
                key_overrides = self.choice(
                    [{}] * 12 + [{"round_no": 9}, {"series_id": 2**33}]
                )
                loaded_at = self.instant(self.choice([event["season"]] * 9 + [2025]))
                rows.append(
                    {
                        "result_id": next(self.ids),
                        "loaded_at": loaded_at,
                        **event,
                        **key_overrides,
                        **entrant,
                        **self.outcome(),
                    }
                    | {
                        position_col: self.position(),
                        "laps": self.choice([None, NAN, 50.0, 71.0]),
                    }
                    | {
                        lap_col: self.choice(lap_times)
                        for lap_col in ("q1", "q2", "q3")
                    }
                )
        return rows

    def schedule(self) -> list[dict]:
        now = datetime(2025, 9, 13, 18, tzinfo=UTC)
        start_times = [
            "2025-09-14 15:00:00+05:30",
            "2025-09-13 14:00:01-04:00",
            "2025-09-13 19:00:00+02:00",
        ] * 2 + [
            "2025-09-13 18:00:00+00:00",
            "2025-09-31 10:00:00+00:00",
            "2025-09-14 15:00:00",
            "TBC",
            None,
        ]
        rows = []
        for event in self.events:
            dates = [self.instant(event["season"])] * 5 + [
                now,
                now + timedelta(seconds=1),
                None,
            ]
            row = {
                **event,
                "event_format": self.choice(EVENT_FORMATS),
                "event_date": self.choice(dates),
            }
            for session_no in range(1, 6):
                row[f"session{session_no}"] = self.choice(
                    ["Sprint", "Sprint", "sprint", "Race", None]
                )
                row[f"session{session_no}_date"] = self.choice(start_times)
            rows.append(row)
        return rows

    def fetches(self) -> list[dict]:
        return [
            {
                "fetch_id": next(self.ids),
                "run_id": run_id,
                **event,
                "session_type": session_type,
            }
            | {"error_text": self.choice(ERRORS), "entries": self.entries(entrants)}
            for run_id in (1, 2)
            for event, entrants in zip(self.events, self.fields, strict=True)
            for session_type in ("R", "Q", "S", "FP1")
            if self.random() < 0.4
        ]

    def snapshots(self) -> list[dict]:
        return [
            {
                "snapshot_id": next(self.ids),
                "landed_at": self.instant(),
                "published_at": self.instant(),
                **event,
            }
            | {"session_type": session_type, "entries": self.entries(entrants)}
            for event, entrants in zip(self.events, self.fields, strict=True)
            for session_type in ("Q", "Q", "Q", "S", "S", "R", "FP1")
            if event["season"] in (2024, 2025) and self.random() < 0.6
        ]

    def forecasts(self) -> list[dict]:
        probabilities = [
            0.0,
            0.0005,
            0.1,
            0.5,
            0.5,
            0.8735,
            0.9,
            1.0,
            87.0,
            -0.1,
            NAN,
            None,
        ]
        return [
            {
                "forecast_id": next(self.ids),
                "issued_at": self.instant(),
                "forecaster": forecaster,
                **event,
                **entrant,
            }
            | {
                "probability": (
                    0.25
                    if forecaster == "flat"
                    else self.choice([*probabilities, self.random()])
                )
            }
            for event, entrants in zip(self.events, self.fields, strict=True)
            for entrant in [*entrants, self.entrant()]
            for forecaster in ("big", "big", "big", "Big", "flat")
            if event["season"] in (2017, 2025) and self.random() < 0.7
        ]

    def files(self) -> list[dict]:
        files = []
        for series, season in sorted(
            {(event["series_id"], event["season"]) for event in self.events}
        ):
            events = [
                (event["event_name"], entrants)
                for event, entrants in zip(self.events, self.fields, strict=True)
                if (event["series_id"], event["season"]) == (series, season)
            ]
            for prefix in ("race", "quali", "sprint"):
                name = f"{prefix}_{season}.csv"
                text = self.choice(
                    [self.csv_text(events[:-1])] * 9 + ["", "\r\n\n", "FullName,Year"]
                )
                invalid_names = [f"{name}.bak", f"{name}\n", name.capitalize()]
                files.append(
                    {
                        "series_id": series,
                        "file_name": self.choice([name] * 12 + invalid_names),
                        "csv_text": text,
                    }
                )
        return files

    def csv_text(self, events: list[tuple[str, list[dict]]]) -> str:
        header = self.sample([*CSV_HEADER, "Year", "Laps"], self.choice([11, 12, 12]))
        buffer = io.StringIO()
        newline = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.DictWriter(
            buffer,
            header,
            extrasaction="ignore",
            lineterminator=newline,
            quoting=quoting,
        )
        buffer.write(self.choice(["", newline]))
        writer.writeheader()
        commas = "," * (len(header) - 1)
        for event_name, entrants in [*events, ("Unscheduled", [self.entrant()])]:
            for entrant in [*entrants, entrants[0]]:
                numeric_values = {
                    name: self.choice([self.position(), *EDGE_CASE_NUMBERS])
                    for name in ("Position", "Points")
                }
                writer.writerow(
                    {
                        "FullName": entrant["driver"],
                        "TeamName": entrant["team"],
                        "EventName": event_name,
                        **numeric_values,
                    }
                    | {"GridPosition": self.position(), "Status": self.choice(STATUSES)}
                    | {
                        lap_col: self.choice(LAP_TIMES)
                        for lap_col in ("Q1", "Q2", "Q3")
                    }
                )
            buffer.write(
                self.choice(
                    [
                        "",
                        "cut,off",
                        commas,
                        f'"open{commas}',
                        f'"a"b{commas}',
                        f'a"b{commas}',
                    ]
                )
                + newline
            )
        return buffer.getvalue()
