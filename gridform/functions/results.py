"""Column expressions for points, class labels and imputing missing positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridform.functions.status import MECHANICAL

LAST_PLACE = 20.0
TOP_PLACES = 5
DECISION_THRESHOLD = 0.5


def fill_start_position(position: Column, last_place: float = LAST_PLACE) -> Column:
    """Replace a grid or qualifying position that is null or 0 (a pit-lane start) with last place."""
    return F.when(position != 0, position).otherwise(last_place)


def fill_finish_position(position: Column, last_place: float = LAST_PLACE) -> Column:
    """Replace a null finishing position with last place, leaving 0 unchanged."""
    return F.coalesce(position, F.lit(last_place))


def event_points(race_points: Column, sprint_points: Column) -> Column:
    """Sum race and sprint points, treating nulls as 0."""
    return F.coalesce(race_points, F.lit(0.0)) + F.coalesce(sprint_points, F.lit(0.0))


def finish_position_unless_mechanical(finish_pos: Column, category: Column) -> Column:
    """Return the finishing position, or null for a mechanical failure, which does not reflect pace."""
    return F.when(~category.eqNullSafe(MECHANICAL), finish_pos)


def top_finish(finish_pos: Column, places: int = TOP_PLACES) -> Column:
    """Return the label: 1 for a finish in the top `places`, otherwise 0 (including null positions)."""
    return F.when(finish_pos <= places, 1).otherwise(0)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds `DECISION_THRESHOLD`, otherwise 0."""
    return F.when(probability > DECISION_THRESHOLD, 1).otherwise(0)
