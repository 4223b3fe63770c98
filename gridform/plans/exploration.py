"""Jobs for exploring and profiling the data before training a model."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import NUMERIC_FEATURES, QUALI, RACE, SESSION_LABELS, SPRINT
from gridform.operators import profiling
from gridform.operators.form import with_form
from gridform.operators.frames import union_by_name, top_n_per_key, explode_records
from gridform.operators.ranking import form_leaderboard
from gridform.operators.snapshots import build_form_snapshot
from gridform.operators.spellings import find_spelling_variants
from gridform.operators.weekend import (
    WEEKEND_COLUMNS,
    build_weekend,
    fill_positions,
    join_sessions,
)
from gridform.runtime import checkpoint, run_concurrently
from gridform.settings import DEFAULTS, Settings
from gridform.sources.schemas import RESULT_TABLES
from gridform.sources.tables import read_raw_table
from gridform.workspace import Workspace

# Maps each lookup name to a column and the value to match in it; None matches missing values.
DEFAULT_LOOKUPS = {
    "status_debris": ("status", "Debris"),
    "no_quali_time": ("best_quali_s", None),
    "no_quali_pos": ("quali_pos", None),
}


def _build_full_weekend(workspace: Workspace) -> DataFrame:
    return build_weekend(
        workspace.cleaned(RACE), workspace.cleaned(QUALI), workspace.cleaned(SPRINT)
    )


def _profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        profiling.column_profile(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _unpivot_raw_numerics(workspace: Workspace, session_type: str) -> DataFrame:
    numeric_cols = [
        "quali_pos" if session_type == QUALI else "finish_pos",
        "grid_pos",
        "points",
        "laps",
    ]
    raw_df = workspace.raw(session_type).withColumn(
        "table_name", F.lit(RESULT_TABLES[session_type])
    )
    return profiling.unpivot_numeric_columns(
        raw_df, numeric_cols, ["table_name", "season"]
    )


def _status_counts(workspace: Workspace, df: DataFrame) -> DataFrame:
    exploded_statuses = explode_records(
        {"column_name": name, "value_text": F.col(name)}
        for name in ("status", "status_category")
    )
    values_df = df.select(workspace.is_current.alias("is_current"), exploded_statuses)
    return profiling.value_counts(
        values_df, "value_text", ["is_current", "column_name"]
    )


def _quali_position_counts(workspace: Workspace, df: DataFrame) -> DataFrame:
    return profiling.value_counts(
        df.withColumn("is_current", workspace.is_current), "quali_pos", ["is_current"]
    )


def column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the data type and number of non-missing values of every column in the raw result tables."""
    return _profile_tables(
        {name: read_raw_table(spark, data_dir, name) for name in RESULT_TABLES.values()}
    )


def numeric_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary statistics for the numeric columns of each season's raw results."""
    workspace = Workspace(spark, data_dir, settings)
    return profiling.summarize(
        union_by_name(_unpivot_raw_numerics(workspace, kind) for kind in SESSION_LABELS)
    )


def feature_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary statistics for the numeric features over all rows, with exact quartiles."""
    features_df = checkpoint(
        Workspace(spark, data_dir, settings).features.select(*NUMERIC_FEATURES)
    )
    return profiling.summarize(
        profiling.unpivot_numeric_columns(features_df, NUMERIC_FEATURES)
    )


def feature_quartiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the quartiles of each numeric feature per season, for low-cost drift monitoring."""
    features_df = Workspace(spark, data_dir, settings).features
    return profiling.estimate_quartiles(
        profiling.unpivot_numeric_columns(features_df, NUMERIC_FEATURES, ["season"])
    )


def status_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count race results by status and by status category, for past seasons and the current season."""
    workspace = Workspace(spark, data_dir, settings)
    return _status_counts(workspace, workspace.cleaned(RACE))


def quali_position_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows per qualifying position after imputation, to show how many default to last place."""
    workspace = Workspace(spark, data_dir, settings)
    return _quali_position_counts(
        workspace,
        fill_positions(
            join_sessions(workspace.cleaned(RACE), workspace.cleaned(QUALI), None)
        ),
    )


def preview_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 20
) -> DataFrame:
    """Return the first `count` cleaned rows of each session type and season."""
    sessions_df = Workspace(spark, data_dir, settings).cleaned_sessions()
    preview_df = top_n_per_key(
        sessions_df,
        ["session_type", "season"],
        ["round_no", "event_name", "result_id"],
        count,
        "row_no",
    )
    return preview_df.select("session_type", "row_no", *WEEKEND_COLUMNS)


def rows_with_nulls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the weekend rows that still contain nulls after imputation, with the affected columns."""
    return profiling.rows_with_nulls(
        _build_full_weekend(Workspace(spark, data_dir, settings))
    )


def row_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    lookups: Mapping[str, tuple[str, object]] = DEFAULT_LOOKUPS,
) -> DataFrame:
    """Look up weekend rows by an exact or a missing value in a column."""
    return profiling.look_up_rows(
        _build_full_weekend(Workspace(spark, data_dir, settings)), lookups
    )


def name_variants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List driver and team spellings that differ only in case, surrounding whitespace or Unicode normalization.

    Form calculations treat each variant as a separate driver or team.
    """
    return find_spelling_variants(
        Workspace(spark, data_dir, settings).cleaned_sessions()
    )


def exploration_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile raw and cleaned race and qualifying data, and return each driver's form based on race points.

    Profiles, incomplete rows, frequencies and leaderboards are written under `exploration`.
    """
    workspace = Workspace(spark, data_dir, settings)
    weekend_df = build_weekend(workspace.cleaned(RACE), workspace.cleaned(QUALI))
    raw_tables = {
        RESULT_TABLES[kind]: read_raw_table(spark, data_dir, RESULT_TABLES[kind])
        for kind in (RACE, QUALI)
    }
    section_builders = {
        "columns": lambda: _profile_tables(raw_tables | {"weekend": weekend_df}),
        "quali_summary": lambda: profiling.summarize(
            _unpivot_raw_numerics(workspace, QUALI)
        ),
        "incomplete_rows": lambda: profiling.rows_with_nulls(weekend_df),
        "status_counts": lambda: _status_counts(workspace, weekend_df),
        "quali_position_counts": lambda: _quali_position_counts(workspace, weekend_df),
        "form_leaderboard": lambda: form_leaderboard(
            with_form(weekend_df, settings.window)
        ),
    }
    output_tables = {
        name: workspace.output(f"exploration/{name}") for name in section_builders
    }

    def write_section(name: str) -> None:
        output_tables[name].replace(section_builders[name]())

    run_concurrently(spark, [partial(write_section, name) for name in section_builders])
    race_counts_df = weekend_df.groupBy("driver").agg(F.count("*").alias("n_races"))
    incomplete_counts_df = (
        output_tables["incomplete_rows"]
        .read()
        .groupBy("driver")
        .agg(F.count("*").alias("n_incomplete"))
    )
    summary_df = (
        build_form_snapshot(weekend_df, settings.window)
        .join(race_counts_df, "driver")
        .join(incomplete_counts_df, "driver", "left")
    )
    return summary_df.fillna(0, ["n_incomplete"])
