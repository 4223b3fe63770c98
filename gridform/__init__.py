"""Form features and top-five predictions for motor-racing results, on Spark."""

from gridform.runtime import build_session
from gridform.settings import Booster, Grid, Settings
from gridform.sources.store import StoredTable

__all__ = ["Booster", "Grid", "Settings", "StoredTable", "build_session"]
