"""Tests for model inference. The models, responses and API key are all fake."""

import io
import json
import os
import time
import uuid
from itertools import accumulate
from urllib import request as http
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from quietdesk import CallPolicy, Model, Reply, Request
from quietdesk.models.chat_endpoint import ChatEndpoint
from quietdesk.operators.inference import (
    REPAIR_INSTRUCTION,
    request_json,
    complete_prompts,
)
from quietdesk.schemas import STRING, schema
from tests.support import create_dataframe, collect_sorted_tuples

NO_BACKOFF_POLICY = CallPolicy(backoff_seconds=0)


def make_requests(spark, prompts):
    df = create_dataframe(
        spark, ({"prompt": prompt} for prompt in prompts), schema(prompt=STRING)
    )
    return df.withColumn("request_id", col("prompt"))


def make_recording_model(folder, complete):
    """Return a model that records each call in a separate file, and a function to read the recorded calls."""

    def record_call(request):
        start_time = time.time()
        reply = complete(request)
        (folder / uuid.uuid4().hex).write_text(
            json.dumps([start_time, time.time(), request])
        )
        return reply

    def read_calls():
        records = sorted(json.loads(file.read_text()) for file in folder.iterdir())
        return [
            (start_time, end_time, Request(*request))
            for start_time, end_time, request in records
        ]

    return Model("recorded", record_call), read_calls


def test_retries_only_transient_failures(spark):
    def complete(request):
        if request.prompt == "unplugged":
            raise ConnectionError("no route")
        if request.prompt == "buggy":
            raise KeyError("choices")
        if request.prompt == "recovers":
            return Reply("fine") if request.attempt == 3 else Reply(None, 429)
        return {
            "down": Reply(None, 503),
            "denied": Reply("no", 401),
            "blank": "",
            "odd": Reply(None),
        }[request.prompt]

    expected = [
        ("blank", 1, "ok", "", None, 200, None),
        ("buggy", 1, "refused", None, "KeyError('choices')", None, None),
        ("denied", 1, "refused", None, "status 401: no", 401, "no"),
        ("down", 3, "exhausted", None, "status 503", 503, None),
        ("odd", 1, "bad_shape", None, "a response without text", 200, None),
        ("recovers", 3, "ok", "fine", None, 200, None),
        ("unplugged", 3, "exhausted", None, "ConnectionError('no route')", 0, None),
    ]
    requests_df = make_requests(spark, [row[0] for row in expected])
    assert (
        collect_sorted_tuples(
            complete_prompts(requests_df, Model("flaky", complete), NO_BACKOFF_POLICY)
        )
        == expected
    )


def test_retries_use_exponential_backoff(spark, tmp_path):
    model, read_calls = make_recording_model(tmp_path, lambda request: Reply(None, 500))
    complete_prompts(make_requests(spark, ["p"]), model)
    first, second, third = (start_time for start_time, _, _ in read_calls())
    assert 1 <= second - first < 2 <= third - second < 4


@pytest.mark.parametrize("requests_per_task", [1000, 5])
def test_calls_respect_concurrency_limit_and_run_once_across_actions(
    spark, tmp_path, requests_per_task
):
    model, read_calls = make_recording_model(
        tmp_path, lambda request: time.sleep(0.05) or Reply("{}")
    )
    policy = CallPolicy(concurrency=3, requests_per_task=requests_per_task)
    answers_df = request_json(make_requests(spark, map(str, range(40))), model, policy)
    assert answers_df.count() == len(answers_df.collect()) == len(read_calls()) == 40
    events = sorted(
        event
        for start_time, end_time, _ in read_calls()
        for event in [(start_time, 1), (end_time, -1)]
    )
    assert max(accumulate(delta for _, delta in events)) <= 3


def test_worker_crash_repeats_only_failed_task_requests(spark, tmp_path):
    def complete(request):
        if request.prompt == "17" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return request.prompt

    model, read_calls = make_recording_model(tmp_path, complete)
    prompts = sorted(map(str, range(60)))
    replies_df = complete_prompts(
        make_requests(spark, prompts),
        model,
        CallPolicy(concurrency=4, requests_per_task=5),
    )
    assert collect_sorted_tuples(replies_df, "response") == [
        (prompt,) for prompt in prompts
    ]
    assert 60 <= len(read_calls()) < 70


def test_malformed_reply_gets_one_repair_attempt_at_temperature_zero(spark, tmp_path):
    replies = {"good": "```\n{}\n```", "fixable": "{,}", "hopeless": "[1]"}

    def complete(request):
        return Reply(
            '{"a": 1}'
            if request.prompt.endswith("{,}")
            else replies[request.request_id]
        )

    model, read_calls = make_recording_model(tmp_path, complete)
    answers_df = request_json(make_requests(spark, replies), model, system="be brief")
    assert collect_sorted_tuples(answers_df, "request_id", "outcome", "json_text") == [
        ("fixable", "repaired", '{"a": 1}'),
        ("good", "parsed", "{}"),
        ("hopeless", "unrepaired", None),
    ]
    initial_requests = [Request(name, name, "be brief", 0.2, 2048) for name in replies]
    repair_requests = [
        Request(
            name, REPAIR_INSTRUCTION + replies[name], None, 0.0, 2048, is_repair=True
        )
        for name in ("fixable", "hopeless")
    ]
    assert sorted(request for _, _, request in read_calls()) == sorted(
        initial_requests + repair_requests
    )


class StubResponse(io.BytesIO):
    status = 200


def test_chat_endpoint_sends_prompt_and_api_key(monkeypatch):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(http_request)
        return StubResponse(b'{"choices": [{"message": {"content": "hello"}}]}')

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    model = ChatEndpoint("https://models.example/v1/", "MODEL_KEY").model("small")
    assert model.complete(Request(1, "why?", "be brief", 0.2, 64)) == Reply(
        "hello", 200
    )
    assert sent_requests[0].full_url == "https://models.example/v1/chat/completions"
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-real-key"
    assert json.loads(sent_requests[0].data) == {
        "model": "small",
        "messages": [
            {"role": "system", "content": "be brief"},
            {"role": "user", "content": "why?"},
        ],
        "temperature": 0.2,
        "max_tokens": 64,
    }


@pytest.mark.parametrize(
    ("body", "status", "text"),
    [
        (b"<html>", 200, None),
        (b'{"choices": []}', 200, None),
        (b"no key", 403, "no key"),
    ],
)
def test_chat_endpoint_returns_failures_as_replies(monkeypatch, body, status, text):
    def fake_urlopen(http_request, timeout):
        if status != 200:
            raise HTTPError(
                http_request.full_url, status, "refused", {}, io.BytesIO(body)
            )
        return StubResponse(body)

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    model = ChatEndpoint("https://models.example").model("small")
    assert model.complete(Request(1, "why?", None, 0.0, 64)) == Reply(text, status)
