"""Before-and-after analysis of public transit timetables on Apache Spark."""

from routeshift.config import DEFAULT_STUDY, ServiceWindow, Study
from routeshift.plans.ingest import ingest_feed, repair_timetable, validate_feed
from routeshift.plans.model import Model, StoredModel
from routeshift.plans.reports import write_reports
from routeshift.plans.split import split_feed
from routeshift.plans.sql_api import register_sql
from routeshift.session import build_session
from routeshift.sources.feed import Feed
from routeshift.workspace import temporary_staging

__all__ = [
    "DEFAULT_STUDY",
    "Feed",
    "Model",
    "ServiceWindow",
    "StoredModel",
    "Study",
    "build_session",
    "ingest_feed",
    "register_sql",
    "repair_timetable",
    "split_feed",
    "temporary_staging",
    "validate_feed",
    "write_reports",
]
