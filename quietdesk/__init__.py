"""Find preventable, recurring work in help-desk tickets with PySpark."""

import sys

from pyspark import cloudpickle

from quietdesk.models.base import CallPolicy, Model, Reply, Request
from quietdesk.periods import ReviewCalendar, ReviewWindow
from quietdesk.plans.analysis import analyze
from quietdesk.plans.imports import import_exports, import_staged_rows, merge_exports
from quietdesk.plans.recommendation import recommend
from quietdesk.plans.review import Desk
from quietdesk.runtime.session import build_session
from quietdesk.sources.answer_cache import AnswerCache
from quietdesk.sources.ticket_store import TicketStore

__all__ = [
    "AnswerCache",
    "CallPolicy",
    "Desk",
    "Model",
    "Reply",
    "Request",
    "ReviewCalendar",
    "ReviewWindow",
    "TicketStore",
    "analyze",
    "build_session",
    "import_exports",
    "import_staged_rows",
    "merge_exports",
    "recommend",
]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
