"""Detection and normalization of spelling variants, which form calculations treat as different drivers or teams."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.columns import (
    ENTRANT_KEY,
    EVENT_ORDER,
    FORM_FEATURES,
    NAME_COLUMNS,
    RACE,
    RESULT_BASE_COLUMNS,
    ROW_ORDER,
    TEAM_EVENT_KEY,
)
from gridform.functions.results import LAST_PLACE, fill_finish_position
from gridform.operators.form import (
    TEAM_FORM_COLUMNS,
    driver_lags,
    fill_driver_form,
    aggregate_team_scores,
    with_score,
    with_team_form,
)
from gridform.operators.frames import union_by_name, explode_records
from gridform.operators.rolling import Lag, with_lags
from gridform.operators.skew import attach, broadcast_if_small
from gridform.runtime import checkpoint, ship_package

# The characters with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def plain_form(spelling: str) -> str:
    """Trim a name and normalize it for Unicode caseless matching, which has no built-in Spark function."""
    return unicodedata.normalize(
        "NFD", unicodedata.normalize("NFD", spelling.strip(WHITESPACE)).casefold()
    )


def find_spelling_variants(sessions_df: DataFrame) -> DataFrame:
    """Return the spellings in the unioned clean sessions that share a `plain_form`, with usage statistics.

    `usual_spelling` is the canonical spelling: the most frequent in its group. The UDF runs only on distinct spellings.
    """
    ship_package(sessions_df.sparkSession)

    @F.arrow_udf("string")
    def normalize_spellings(spellings: pa.Array) -> pa.Array:
        return pa.array(map(plain_form, spellings.to_pylist()), pa.string())

    exploded_names = explode_records(
        {"column_name": name, "spelling": F.col(name)} for name in NAME_COLUMNS
    )
    usage_aggs = {
        "n_rows": F.count("*"),
        "n_races": F.count_if(F.col("session_type") == RACE),
        "first_season": F.min("season"),
        "last_season": F.max("season"),
    }
    by_spelling = sessions_df.select("session_type", "season", exploded_names).groupBy(
        "column_name", "spelling"
    )
    usage_df = by_spelling.agg(*[expr.alias(name) for name, expr in usage_aggs.items()])
    spellings_df = checkpoint(
        usage_df.withColumn("plain", normalize_spellings("spelling"))
    )
    group_keys = ["column_name", "plain"]
    canonical_spelling = F.min(F.struct(-F.col("n_rows"), "spelling"))[
        "spelling"
    ].alias("usual_spelling")
    groups_df = (
        spellings_df.groupBy(*group_keys)
        .agg(canonical_spelling, F.count("*").alias("n_spellings"))
        .filter("n_spellings > 1")
    )
    variants_df = attach(spellings_df, groups_df, group_keys, "inner")
    return variants_df.select(
        "column_name", "spelling", "usual_spelling", "n_spellings", *usage_aggs
    )


def with_canonical_spellings(df: DataFrame, variants_df: DataFrame) -> DataFrame:
    """Replace the driver and team names reported by `find_spelling_variants` with their canonical spelling."""
    for name in NAME_COLUMNS:
        noncanonical_df = variants_df.filter(
            (F.col("column_name") == name)
            & (F.col("spelling") != F.col("usual_spelling"))
        )
        lookup_df = noncanonical_df.select(
            F.col("spelling").alias(name), "usual_spelling"
        )
        joined_df = attach(
            df,
            broadcast_if_small(lookup_df, F.octet_length(F.concat(*lookup_df.columns))),
            [name],
        )
        df = joined_df.withColumn(name, F.coalesce("usual_spelling", name)).drop(
            "usual_spelling"
        )
    return df


def compare_form_by_spelling(
    race_df: DataFrame, sprint_df: DataFrame, variants_df: DataFrame, window: int
) -> DataFrame:
    """Compute each entrant's form under canonical spellings and, in the `stored_*` columns, under stored spellings.

    `race_df` and `sprint_df` hold rows with a driver and team, including duplicates. The rows of a stored spelling are
    a subset of those of its canonical spelling, so both calculations share each shuffle. `is_kept` is false for
    a row that is superseded by a newer one under canonical spellings.
    """
    results_df = checkpoint(
        _compare_results_by_spelling(race_df, sprint_df, variants_df)
    )
    lags = [
        *driver_lags(window, within=("is_kept",)),
        *driver_lags(window, "stored_", ("stored_driver",)),
    ]
    drivers_df = with_lags(results_df, ["driver"], ROW_ORDER, lags).filter("is_kept")
    stored_teams_df, canonical_teams_df = _compare_team_form_by_spelling(
        results_df, window
    )
    form_df = drivers_df.join(stored_teams_df, TEAM_EVENT_KEY, "left").join(
        canonical_teams_df, TEAM_EVENT_KEY, "left"
    )
    form_df = form_df.withColumns(
        {
            f"stored_{name}": F.col("forms")[F.col("stored_team")][name]
            for name in TEAM_FORM_COLUMNS
        }
    )
    stored_cols = [f"stored_{name}" for name in (*NAME_COLUMNS, *FORM_FEATURES)]
    return fill_driver_form(fill_driver_form(form_df), "stored_").select(
        *RESULT_BASE_COLUMNS, *FORM_FEATURES, *stored_cols
    )


def _compare_results_by_spelling(
    race_df: DataFrame, sprint_df: DataFrame, variants_df: DataFrame
) -> DataFrame:
    """Return the latest race row per stored entrant key, with `score` and `place` under both spellings."""
    stored_cols = {f"stored_{name}": F.col(name) for name in NAME_COLUMNS}
    finish_pos = fill_finish_position(F.col("finish_pos"), LAST_PLACE).alias(
        "finish_pos"
    )
    race_results_df = race_df.select(
        *RESULT_BASE_COLUMNS,
        finish_pos,
        "status_category",
        "points",
        F.lit(True).alias("is_race"),
    )
    sprint_results_df = sprint_df.select(
        "result_id", *ENTRANT_KEY, "sprint_points", F.lit(False).alias("is_race")
    )
    results_df = with_canonical_spellings(
        union_by_name([race_results_df, sprint_results_df]).withColumns(stored_cols),
        variants_df,
    )

    def build_dedup_exprs(*keys: str) -> tuple[Column, Column]:
        """Return a flag for the latest race row per key, and the points of that key's latest sprint row."""
        sprints_first = Window.partitionBy(*keys).orderBy(
            "is_race", F.desc("result_id")
        )
        points = F.first("sprint_points").over(
            sprints_first.rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.col("is_race") & ~F.lag("is_race", 1, False).over(
            sprints_first
        ), F.coalesce(points, F.lit(0.0))

    (is_kept, points), (is_newest, stored_points) = build_dedup_exprs(
        *ENTRANT_KEY
    ), build_dedup_exprs(*ENTRANT_KEY, *stored_cols)
    dedup_cols = {
        "is_kept": is_kept,
        "is_newest": is_newest,
        "usual_points": points,
        "sprint_points": stored_points,
    }
    stored_df = with_score(results_df.withColumns(dedup_cols).filter("is_newest"))
    stored_df = stored_df.withColumnsRenamed(
        {"score": "stored_score", "place": "stored_place"}
    )
    comparison_df = with_score(
        stored_df.withColumn("sprint_points", F.col("usual_points"))
    )
    return comparison_df.select(
        *RESULT_BASE_COLUMNS,
        *stored_cols,
        "is_kept",
        "score",
        "place",
        "stored_score",
        "stored_place",
    )


def _compare_team_form_by_spelling(
    results_df: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return team form under stored and under canonical spellings, both keyed by canonical team and event.

    In the first DataFrame, `forms` maps each stored spelling to its form.
    """
    stored_cols = {
        "usual_team": F.col("team"),
        "team": F.col("stored_team"),
        "score": F.col("stored_score"),
    }
    stored_df = with_team_form(
        aggregate_team_scores(results_df.withColumns(stored_cols), "usual_team"), window
    )
    form_map = F.map_from_entries(
        F.collect_list(F.struct("team", F.struct(*TEAM_FORM_COLUMNS)))
    ).alias("forms")
    form_maps_df = (
        stored_df.groupBy("usual_team", *EVENT_ORDER)
        .agg(form_map)
        .withColumnRenamed("usual_team", "team")
    )
    canonical_df = with_team_form(
        aggregate_team_scores(results_df.filter("is_kept")), window
    )
    return form_maps_df, canonical_df.select(*TEAM_EVENT_KEY, *TEAM_FORM_COLUMNS)
