"""Queries for each inference stage: evidence sampling, prompt building, model calls, repair and type conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from quietdesk.models.base import Model
from quietdesk.models.replay import REPLAY_POLICY, resolve_logged_answers, replay_model
from quietdesk.operators import answers, evidence, inference, patterns, prompts
from quietdesk.operators.costly import repartition_small_scan
from quietdesk.queries.snapshot import LAST_30_DAYS, Snapshot
from quietdesk.runtime.scratch import materialize
from quietdesk.schemas import ANSWER_FIELDS, PATTERN_KEY


def representative_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 15 representative tickets per significant pattern, across all stored tickets."""
    sample = evidence.representative_sample(Snapshot(spark, folder).tickets())
    return sample.select(
        *PATTERN_KEY,
        "position",
        "ticket_number",
        "sub_issue_type",
        "description_length",
        "tier",
    )


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prompt for each significant pattern in the last 30 days."""
    snapshot = Snapshot(spark, folder)
    significant = patterns.detect_patterns(snapshot.recent_tickets()).filter(
        patterns.is_significant()
    )
    with_prompts = prompts.build_prompts(
        materialize(significant, "patterns"), snapshot.tickets(), LAST_30_DAYS
    )
    return with_prompts.select(
        *PATTERN_KEY, "ticket_count", "sample_size", "evidence", "trend_label", "prompt"
    )


def batch_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Send each logged request to the replay model, with retries."""
    completions = inference.complete_prompts(
        *_load_logged_requests(spark, folder), REPLAY_POLICY
    )
    return completions.select("reply_id", "attempts", "outcome", "response")


def parse_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the code fence from each logged reply and check whether the result is a JSON object."""
    replies = Snapshot(spark, folder).reply_log().select("reply_id", "reply").distinct()
    return answers.parse_replies(replies, col("reply")).drop("reply")


def repair_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each logged request, making one repair attempt for each unparseable reply."""
    responses = inference.request_json(
        *_load_logged_requests(spark, folder), REPLAY_POLICY
    )
    return responses.select("reply_id", "outcome", "json_text", "repair_prompt")


def project_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the typed answer fields for each logged request that returned a JSON object."""
    log = repartition_small_scan(Snapshot(spark, folder).reply_log())
    json_answers = resolve_logged_answers(log).filter(
        col("answer_state") != answers.NOT_OBJECT
    )
    return json_answers.select(
        "reply_id", *ANSWER_FIELDS, (~answers.is_convertible()).alias("is_error")
    ).distinct()


def _load_logged_requests(spark: SparkSession, folder: str) -> tuple[DataFrame, Model]:
    """Return the logged requests and a model that replays them. The log stores pattern keys, not prompt text."""
    log = Snapshot(spark, folder).reply_log()
    placeholder_prompt = concat_ws(" | ", *PATTERN_KEY)
    requests = log.select(
        "reply_id",
        col("reply_id").alias("request_id"),
        placeholder_prompt.alias("prompt"),
    ).distinct()
    return requests, replay_model("logged", log, keys=["reply_id"])
