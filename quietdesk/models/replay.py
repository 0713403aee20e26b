"""Replay a log of earlier model requests instead of calling the model, for dry runs and backfills.

A log row holds the status of each attempt, the successful reply, and the reply to a repair request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, struct, when

from quietdesk.functions.replies import strip_code_fence
from quietdesk.models.base import (
    SUCCESS_STATUSES,
    TRANSIENT_STATUSES,
    TRANSPORT_ERROR,
    CallPolicy,
    Model,
    Reply,
    Request,
)
from quietdesk.operators.answers import parse_replies, parse_answers
from quietdesk.operators.skew import first_per_group, prefilter_by_keys
from quietdesk.schemas import PATTERN_KEY

# Replayed calls are instant and free, so they need no backoff and only infrequent checkpoints.
REPLAY_POLICY = CallPolicy(backoff_seconds=0.0, requests_per_task=200_000)

_REPLAY_COLUMNS = ("statuses", "reply", "repair_reply")


def get_latest_requests(log: DataFrame, keys: Sequence[str] = PATTERN_KEY) -> DataFrame:
    """Return the logged request with the highest ``reply_id`` for each value of ``keys``."""
    return first_per_group(log, keys, [desc("reply_id")])


def replay_model(name: str, log: DataFrame, keys: Sequence[str] = PATTERN_KEY) -> Model:
    """Return a model that serves each request by replaying the latest ``log`` entry with the same ``keys``.

    The log is joined to the requests, so it can be of any size. Unmatched requests get no reply.
    """

    def add_replay_context(requests: DataFrame) -> DataFrame:
        latest = get_latest_requests(prefilter_by_keys(log, requests, keys), keys)
        return requests.join(
            latest.select(*keys, struct(*_REPLAY_COLUMNS).alias("context")),
            list(keys),
            "left",
        )

    return Model(name, _replay_request, add_replay_context)


def resolve_logged_answers(
    log: DataFrame, policy: CallPolicy = REPLAY_POLICY
) -> DataFrame:
    """Add the outcome of each logged request: ``json_text``, ``answer_state`` and the answer fields.

    This is equivalent to using a ``replay_model`` but makes no calls, so it runs at any parallelism and on
    streaming DataFrames. ``was_delivered`` distinguishes failed calls from replies that are not JSON objects.
    """
    attempt_statuses = F.slice("statuses", 1, policy.max_tries)
    final_status = get(
        F.filter(attempt_statuses, lambda status: ~status.isin(*TRANSIENT_STATUSES)), 0
    )
    succeeded = final_status.between(SUCCESS_STATUSES[0], SUCCESS_STATUSES[-1])
    initial_replies = parse_replies(log, when(succeeded, col("reply")))
    was_delivered = col("json_text").isNotNull()
    final_json = when(col("is_valid"), col("json_text")).when(
        was_delivered, strip_code_fence(col("repair_reply"))
    )
    replies = initial_replies.withColumns(
        {"was_delivered": was_delivered, "json_text": final_json}
    )
    return parse_answers(replies.drop("is_valid", *_REPLAY_COLUMNS), col("json_text"))


def _replay_request(request: Request) -> Reply | None:
    log_entry = request.context
    if log_entry is None:
        return None
    if request.is_repair:
        return Reply(log_entry["repair_reply"])
    status = dict(enumerate(log_entry["statuses"], start=1)).get(request.attempt)
    return Reply(log_entry["reply"], TRANSPORT_ERROR if status is None else status)
