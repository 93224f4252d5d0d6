"""HTTP transport for calling external web services."""

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from ledgerline import runtime
from ledgerline.sources.calls import Response, Request

runtime.ship_module_to_executors(__name__)

# Endpoint path template and authentication header for the bank's statement API.
STATEMENT_PATH = "/personal/statement/{account_id}/{from_unix}/{to_unix}"
TOKEN_HEADER = "X-Token"


def _url_encode(value: object) -> str:
    return urllib.parse.quote(str(value), safe="")


@dataclass(frozen=True)
class TokenFiles:
    """A token provider backed by secrets mounted on the executors, one file per ``token_id``.

    Tokens are read at request time, so they never appear in rows, query plans or task closures.
    """

    folder: str

    def __call__(self, token_id: str) -> str:
        return (
            Path(self.folder, _url_encode(token_id)).read_text(encoding="utf-8").strip()
        )


@dataclass(frozen=True)
class HttpTransport:
    """Send GET requests to ``template`` formatted with the request's fields, or to its ``url`` if unset."""

    template: str | None = None
    token_for: Callable[[str], str] | None = None
    timeout_seconds: float = 30.0
    open_url: Callable = urllib.request.urlopen

    @classmethod
    def for_statements(
        cls, base_url: str, token_provider: Callable[[str], str]
    ) -> "HttpTransport":
        """Create a transport for the statement API at ``base_url``."""
        return cls(base_url.rstrip("/") + STATEMENT_PATH, token_provider)

    def __call__(self, request: Request) -> Response:
        if self.template is None:
            http_request = urllib.request.Request(request["url"])
        else:
            url_params = {name: _url_encode(value) for name, value in request.items()}
            http_request = urllib.request.Request(self.template.format_map(url_params))
        if self.token_for is not None:
            http_request.add_unredirected_header(
                TOKEN_HEADER, self.token_for(request["token_id"])
            )
        try:
            with self.open_url(http_request, timeout=self.timeout_seconds) as response:
                return Response(response.status, response.read().decode("utf-8"))
        except urllib.error.HTTPError as error:
            return Response(error.code, error.read().decode("utf-8", errors="replace"))
