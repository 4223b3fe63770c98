"""Jobs that validate the stored results and join them into the weekend table."""

from pyspark.sql import DataFrame, SparkSession

from gridform.columns import QUALI, RACE, SESSION_LABELS, SPRINT
from gridform.operators import weekend
from gridform.operators.cleaning import union_sessions, find_rejected_rows
from gridform.settings import DEFAULTS, Settings
from gridform.sources.schemas import RESULT_TABLES
from gridform.workspace import Workspace


def clean_race(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate race results to one valid row per entrant and categorize the finishing status."""
    return Workspace(spark, data_dir, settings).cleaned(RACE, all_seasons=True)


def clean_quali(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate qualifying results to one valid row per entrant, with the best lap in seconds."""
    return Workspace(spark, data_dir, settings).cleaned(QUALI, all_seasons=True)


def clean_sprint(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate sprint results to one valid row per entrant."""
    return Workspace(spark, data_dir, settings).cleaned(SPRINT, all_seasons=True)


def rejected_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every raw row that cleaning rejects to `rejected_results`."""
    workspace = Workspace(spark, data_dir, settings)
    return workspace.publish(
        "rejected_results",
        find_rejected_rows(workspace.raw_sessions(), workspace.cleaned_sessions()),
        ["season"],
    )


def clean_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean all three result tables and return their union.

    Writes valid rows to `clean_race`, `clean_quali` and `clean_sprint`, and rejected rows to `rejected_results`.
    """
    workspace = Workspace(spark, data_dir, settings)
    table_names = {kind: f"clean_{label}" for kind, label in SESSION_LABELS.items()}
    workspace.publish_all(
        {
            name: workspace.cleaned(kind, all_seasons=True)
            for kind, name in table_names.items()
        },
        ["season"],
    )
    cleaned_df = union_sessions(
        {kind: workspace.output(name).read() for kind, name in table_names.items()}
    )
    workspace.output("rejected_results", ["season"]).replace(
        find_rejected_rows(workspace.raw_sessions(), cleaned_df)
    )
    return cleaned_df


def joined_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join race entrants to qualifying and sprint results without imputation, to show the values as recorded."""
    workspace = Workspace(spark, data_dir, settings)
    return weekend.join_sessions(
        workspace.cleaned(RACE), workspace.cleaned(QUALI), workspace.cleaned(SPRINT)
    )


def weekend_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join race entrants to qualifying and sprint results, impute missing values and write `weekend_table`."""
    workspace = Workspace(spark, data_dir, settings)
    session_dfs = [
        weekend.require_unique_entrants(workspace.cleaned(kind), name)
        for kind, name in RESULT_TABLES.items()
    ]
    return workspace.publish(
        "weekend_table", weekend.build_weekend(*session_dfs), ["season"]
    )


def unmatched_entries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find entrants that have no qualifying match in the weekend join, or that it drops for having no race row."""
    workspace = Workspace(spark, data_dir, settings)
    return weekend.find_unmatched_entrants(
        workspace.raw_sessions().filter(workspace.in_loaded_seasons)
    )


def imputation_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the imputed values in the weekend table, per series and season."""
    workspace = Workspace(spark, data_dir, settings)
    return weekend.count_filled_values(
        workspace.cleaned(RACE), workspace.cleaned(QUALI)
    )
