"""A model backend for HTTP endpoints that implement the common chat-completions API."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from http.client import HTTPException
from urllib import request as http
from urllib.error import HTTPError

from quietdesk.models.base import TRANSPORT_ERROR, Model, Reply, Request


@dataclass(frozen=True)
class ChatEndpoint:
    """Connection settings for a chat-completions endpoint.

    The API key is read from the environment variable ``key_variable`` on the machine that makes the call,
    so it never appears in a query plan or log. It is sent as a bearer token, or verbatim in ``key_header`` if set.
    """

    base_url: str
    key_variable: str | None = None
    key_header: str | None = None
    timeout_seconds: float = 120.0

    def model(self, name: str) -> Model:
        """Return a ``Model`` that calls the named model on this endpoint."""
        return Model(name, lambda request: self._complete(name, request))

    def _complete(self, name: str, request: Request) -> Reply:
        content_by_role = {"system": request.system, "user": request.prompt}
        body = {
            "model": name,
            "messages": [
                {"role": role, "content": text}
                for role, text in content_by_role.items()
                if text is not None
            ],
            "temperature": request.temperature,
            "max_tokens": request.max_tokens,
        }
        http_request = http.Request(
            f"{self.base_url.rstrip('/')}/chat/completions", json.dumps(body).encode()
        )
        http_request.add_header("Content-Type", "application/json")
        if self.key_variable is not None:
            api_key = os.environ[self.key_variable]
            header, value = (
                (self.key_header, api_key)
                if self.key_header
                else ("Authorization", f"Bearer {api_key}")
            )
            http_request.add_unredirected_header(header, value)
        try:
            with http.urlopen(http_request, timeout=self.timeout_seconds) as response:
                return Reply(_extract_message_text(response.read()), response.status)
        except HTTPError as error:
            return Reply(error.read().decode(errors="replace"), error.code)
        except HTTPException:
            return Reply(None, TRANSPORT_ERROR)


def _extract_message_text(body: bytes) -> str | None:
    try:
        response = json.loads(body)
    except ValueError:
        return None
    match response:
        case {"choices": [{"message": {"content": str(text)}}, *_]}:
            return text
    return None
