"""The language model interface and call policy."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

# The sentinel status for a call that got no response, and the retryable statuses.
TRANSPORT_ERROR = 0
TRANSIENT_STATUSES = (TRANSPORT_ERROR, 429, 500, 502, 503, 504)
SUCCESS_STATUSES = range(200, 400)


class Request(NamedTuple):
    """A single attempt at a completion request.

    ``request_id`` is stable across retries, even after executor loss, so a completion function can
    use it as an idempotency key. ``context`` is the value attached by ``Model.add_context``.
    """

    request_id: Any
    prompt: str
    system: str | None
    temperature: float
    max_tokens: int
    is_repair: bool = False
    attempt: int = 1
    context: Any = None


class Reply(NamedTuple):
    """An attempt's HTTP status and its completion or error message. A successful reply without text is malformed."""

    text: str | None
    status: int = 200


CompletionFn = Callable[[Request], Reply | str | None]


@dataclass(frozen=True)
class Model:
    """A named completion function. The name is part of every cache key.

    ``complete`` returns a ``Reply``, the reply text, or None if no backend can serve the request. It runs on
    executors, so it must be picklable. An ``OSError`` is treated as a transport error and
    retried; any other exception fails only that request. ``add_context`` may join a ``context`` column to
    the requests, for models that need more than the prompt.
    """

    name: str
    complete: CompletionFn
    add_context: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, retry and generation settings for model calls.

    The backoff starts at ``backoff_seconds`` and doubles with each retry. Results are checkpointed after about
    ``requests_per_task`` requests per task, which bounds the cost of calls repeated after executor loss.
    """

    concurrency: int = 5
    max_tries: int = 3
    backoff_seconds: float = 1.0
    temperature: float = 0.2
    max_tokens: int = 2048
    requests_per_task: int = 1000

    def __post_init__(self) -> None:
        if min(self.concurrency, self.max_tries, self.requests_per_task) < 1:
            raise ValueError(
                "concurrency, max_tries and requests_per_task must be at least 1"
            )


DEFAULT_POLICY = CallPolicy()
