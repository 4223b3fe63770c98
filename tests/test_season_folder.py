"""Tests for reading a season cache directory on the executors."""

from gridform.sources.season_csv import read_season_folder
from gridform.sources.season_folder import read_season_files
from tests.helpers import collect_tuples


def test_executor_side_read_matches_file_scan(spark, tmp_path):
    cache_dir = tmp_path / "a cache"
    actual_df = read_season_files(spark, str(cache_dir))
    assert read_season_files(spark, str(cache_dir), with_text=False).isEmpty()
    # The file contents are synthetic, including the invalid UTF-8 byte.
    files = {
        "1/race_2024.csv": b"Zo\xc3\xabl\xff",
        "1/sprint_2024.csv": b"",
        "old/series_id=2/race_2023.csv": b"b",
    }
    files |= dict.fromkeys(
        [
            "race_2022.csv",
            "1/.race_2021.csv",
            "_temporary/3/race_2020.csv",
            "1/notes.txt",
        ],
        b"c",
    )
    for name, content in files.items():
        (cache_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (cache_dir / name).write_bytes(content)
    assert collect_tuples(actual_df) == collect_tuples(
        read_season_folder(spark, str(cache_dir))
    )
    assert actual_df.count() == 4
