"""Run batch LLM inference over a DataFrame of prompts.

Model calls cost money, so results are materialized before they are returned. Re-reading a result or
losing an executor later triggers no further calls. Only a task that fails midway repeats its calls.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from quietdesk.models.base import (
    DEFAULT_POLICY,
    SUCCESS_STATUSES,
    TRANSIENT_STATUSES,
    TRANSPORT_ERROR,
    CallPolicy,
    CompletionFn,
    Model,
    Reply,
    Request,
)
from quietdesk.operators.answers import parse_replies
from quietdesk.runtime.scratch import ScratchDirectory, materialize, scratch_scope
from quietdesk.runtime.session import is_broadcastable
from quietdesk.runtime.storage import escape_glob_path
from quietdesk.schemas import LONG, STRING, schema

# Prompt prefix used to ask the model to repair an unparseable reply.
REPAIR_INSTRUCTION = "Return ONLY valid JSON with no explanation or markdown:\n"


class _CallResult(NamedTuple):
    attempts: int | None
    outcome: str
    response: str | None = None
    error: str | None = None
    last_status: int | None = None
    service_reason: str | None = None


_CALL_RESULT_SCHEMA = schema(
    **dict.fromkeys(_CallResult._fields, STRING)
    | {"attempts": LONG, "last_status": LONG}
)
_CALL_RESULT_ARROW_TYPE = to_arrow_type(_CALL_RESULT_SCHEMA)

# Metadata from a request's initial call, before any repair.
CALL_METADATA_COLUMNS = ("attempts", "last_status", "service_reason")

# Takes one batch's rows and the companion rows for its requests, if any.
BatchTransform = Callable[[DataFrame, DataFrame | None], DataFrame]


def complete_prompts(
    requests: DataFrame,
    model: Model,
    policy: CallPolicy = DEFAULT_POLICY,
    system: str | None = None,
) -> DataFrame:
    """Call ``model`` for each row's ``request_id`` and ``prompt``, returning failures as rows instead of raising.

    Replaces ``prompt`` with ``attempts``, ``response``, ``error``, ``last_status``, ``service_reason``
    (for refusals) and ``outcome``. The outcome is ``ok``, ``bad_shape`` (a success without text),
    ``refused`` (non-retryable), ``exhausted`` or ``no_reply``.
    """

    def process_batch(batch: DataFrame, _: None) -> DataFrame:
        return materialize(
            _build_inference_plan(batch, model.complete, policy, system), "replies"
        )

    return _process_in_batches(requests, model, policy, process_batch)


def request_json(
    requests: DataFrame,
    model: Model,
    policy: CallPolicy = DEFAULT_POLICY,
    system: str | None = None,
    after_batch: BatchTransform | None = None,
    companions: DataFrame | None = None,
) -> DataFrame:
    """Request a JSON object for each ``request_id`` and ``prompt``, with one repair request if parsing fails.

    Replaces ``prompt`` with ``json_text``, ``repair_prompt``, ``error``, the initial call's metadata and
    ``call_outcome``, and ``outcome``, which is ``parsed``, ``repaired``, ``unrepaired`` or ``call_failed``.
    Repair requests use temperature 0 and no system message. ``after_batch`` transforms each batch's
    results before the next batch starts. It also receives the ``companions`` rows that match the batch's
    requests on their shared columns.
    """

    def process_batch(
        batch: DataFrame, batch_companions: DataFrame | None
    ) -> DataFrame:
        replies = _call_and_repair(batch, model.complete, policy, system)
        return (
            replies if after_batch is None else after_batch(replies, batch_companions)
        )

    return _process_in_batches(requests, model, policy, process_batch, companions)


def _process_in_batches(
    requests: DataFrame,
    model: Model,
    policy: CallPolicy,
    process_batch: BatchTransform,
    companions: DataFrame | None = None,
) -> DataFrame:
    """Add ``context`` to the requests and apply ``process_batch`` in batches that bound the requests per task.

    Requests and companions are partitioned by batch once, so each batch reads only its own rows.
    """
    requests = materialize(requests, "requests")
    batch_size = policy.concurrency * policy.requests_per_task
    # Count a small table in a single task to avoid a shuffle.
    num_batches = math.ceil(
        (requests.coalesce(1) if is_broadcastable(requests) else requests).count()
        / batch_size
    )
    if model.add_context is None:
        requests = requests.withColumn("context", lit(None).cast("string"))
    else:
        requests = model.add_context(requests)
    if num_batches <= 1:
        return process_batch(requests, companions).drop("context")

    output_dir = ScratchDirectory(requests.sparkSession, "replies")
    keys = (
        ["request_id"]
        if companions is None
        else [name for name in companions.columns if name in requests.columns]
    )
    companions_by_batch = (
        {} if companions is None else _split_into_batches(companions, keys, num_batches)
    )
    for batch_id, batch in _split_into_batches(requests, keys, num_batches).items():
        batch_companions = (
            None
            if companions is None
            else companions_by_batch.get(batch_id, companions.limit(0))
        )
        with scratch_scope():
            process_batch(batch, batch_companions).drop("context").write.mode(
                "append"
            ).parquet(output_dir.uri)
    return requests.sparkSession.read.parquet(escape_glob_path(output_dir.uri))


def _split_into_batches(
    df: DataFrame, keys: list[str], num_batches: int
) -> dict[str, DataFrame]:
    staging_dir = ScratchDirectory(df.sparkSession, "waves")
    batch_expr = pmod(xxhash64(*keys), lit(num_batches))
    df.withColumn("wave", batch_expr).hint("rebalance", "wave").write.partitionBy(
        "wave"
    ).parquet(staging_dir.uri)
    reader = df.sparkSession.read.schema(df.schema)
    return {
        batch_id: reader.parquet(escape_glob_path(partition.uri))
        for batch_id, partition in staging_dir.partitions().items()
    }


def _call_and_repair(
    requests: DataFrame, complete: CompletionFn, policy: CallPolicy, system: str | None
) -> DataFrame:
    """Call the model and send one repair request for each unparseable reply.

    Raw replies are materialized and parsed on read, so the few inference tasks only make model calls.
    """
    passthrough_columns = [*requests.drop("prompt").columns, "first_call"]
    is_valid = col("is_valid")
    json_text = col("json_text")
    response = col("response")

    initial_replies = parse_replies(
        materialize(
            _build_inference_plan(requests, complete, policy, system), "replies"
        ),
        response,
    )
    initial_replies = initial_replies.withColumn(
        "first_call",
        struct(col("outcome").alias("call_outcome"), *CALL_METADATA_COLUMNS),
    )
    needs_repair = response.isNotNull() & ~is_valid
    parsed_or_failed = initial_replies.where(~needs_repair).withColumns(
        {
            "outcome": when(is_valid, "parsed").otherwise("call_failed"),
            "repair_prompt": lit(None).cast("string"),
        }
    )

    prompt = concat(lit(REPAIR_INSTRUCTION), json_text)
    repair_requests = initial_replies.where(needs_repair).select(
        *passthrough_columns, prompt.alias("prompt"), prompt.alias("repair_prompt")
    )
    repair_plan = _build_inference_plan(
        repair_requests,
        complete,
        replace(policy, temperature=0.0),
        system=None,
        is_repair=True,
    )
    repair_results = parse_replies(
        materialize(repair_plan, "repairs"), response
    ).withColumns(
        {
            "outcome": when(is_valid, "repaired").otherwise("unrepaired"),
            "error": when(
                ~is_valid,
                concat_ws(": ", lit("no JSON object after a repair"), "error"),
            ),
        }
    )

    valid_json = when(is_valid, json_text).alias("json_text")
    output_columns = [
        *passthrough_columns[:-1],
        "outcome",
        valid_json,
        "repair_prompt",
        "error",
        "first_call.*",
    ]
    return parsed_or_failed.select(*output_columns).unionByName(
        repair_results.select(*output_columns)
    )


def _build_inference_plan(
    requests: DataFrame,
    complete: CompletionFn,
    policy: CallPolicy,
    system: str | None,
    is_repair: bool = False,
) -> DataFrame:
    """Build a lazy plan that calls the model on every evaluation. Callers must materialize it.

    Each task makes one call at a time, so the number of partitions bounds the calls in flight.
    """
    request_template = Request(
        None, "", system, policy.temperature, policy.max_tokens, is_repair
    )

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["request_id", "prompt", "context"]).to_pylist()
            call_results = [
                _call_with_retries(complete, request_template._replace(**row), policy)
                for row in rows
            ]
            yield batch.drop_columns("prompt").append_column(
                "call", pa.array(call_results, _CALL_RESULT_ARROW_TYPE)
            )

    passthrough_schema = requests.drop("prompt").schema
    results = requests.repartition(policy.concurrency).mapInArrow(
        infer_batches, schema(passthrough_schema, call=_CALL_RESULT_SCHEMA)
    )
    return results.select(*passthrough_schema.names, "call.*")


def _call_with_retries(
    complete: CompletionFn, request: Request, policy: CallPolicy
) -> _CallResult:
    for attempt in range(1, policy.max_tries + 1):
        if attempt > 1:
            time.sleep(policy.backoff_seconds * 2 ** (attempt - 2))
        result = _call_once(complete, request._replace(attempt=attempt))
        if result.outcome != "exhausted":
            break
    return result


def _call_once(complete: CompletionFn, request: Request) -> _CallResult:
    """Make one attempt and classify it as if it were the last, so retryable failures return ``exhausted``."""
    attempts = request.attempt
    try:
        if (reply := complete(request)) is None:
            return _CallResult(None, "no_reply", error="the model has no reply")
        text, status = Reply(reply) if isinstance(reply, str) else reply
    except OSError as error:
        return _CallResult(
            attempts, "exhausted", error=ascii(error), last_status=TRANSPORT_ERROR
        )
    except Exception as error:
        return _CallResult(attempts, "refused", error=ascii(error))
    # Replace lone surrogates (e.g. from a reply truncated mid-emoji), which cannot be encoded as UTF-8.
    text = text.encode(errors="replace").decode() if isinstance(text, str) else None
    if status in TRANSIENT_STATUSES:
        return _CallResult(
            attempts, "exhausted", error=f"status {status}", last_status=status
        )
    if status not in SUCCESS_STATUSES:
        error = f"status {status}: {text}" if text else f"status {status}"
        return _CallResult(
            attempts, "refused", error=error, last_status=status, service_reason=text
        )
    if text is None:
        return _CallResult(
            attempts, "bad_shape", error="a response without text", last_status=status
        )
    return _CallResult(attempts, "ok", text, last_status=status)
