"""Stand-in clients for the external services the jobs call.

The jobs accept any client with the same shape; these deterministic stand-ins let the jobs run end to end
without network access. They answer from the request alone, so a retried task gets the same answer.
"""

from __future__ import annotations

import hashlib
import html
import json

import pandas as pd


def _digest(*parts) -> str:
    return hashlib.sha256("|".join(str(p) for p in parts).encode("utf-8")).hexdigest()


class StandInTokenService:
    """Token refresh service: returns a new opaque token reference valid for ``expires_in`` seconds."""

    def __init__(self, expires_in: int = 7200):
        self.expires_in = expires_in

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"request_id": batch["request_id"]})
        out["status"] = "ok"
        out["response"] = [json.dumps({"token_ref": "tok-" + _digest(r)[:24], "expires_in": self.expires_in})
                           for r in batch["request_id"]]
        out["error"] = None
        return out


class StandInMarketplace:
    """Marketplace API: accepts every request and answers with an eBay-style acknowledgement."""

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"request_id": batch["request_id"]})
        out["status"] = "ok"
        out["response"] = [json.dumps({"Ack": "Success", "ItemID": str(int(_digest(r)[:10], 16))})
                           for r in batch["request_id"]]
        out["error"] = None
        return out


class StrictOnTitles(StandInMarketplace):
    """Marketplace API that refuses titles of more than 80 characters."""

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = super().__call__(batch)
        titles = batch["payload"].str.extract("<Title>([^<]*)</Title>", expand=False).fillna("").map(html.unescape)
        refusal = json.dumps({"Ack": "Failure", "Errors": {"LongMessage": "Title too long"}})
        out["response"] = out["response"].mask((titles.str.len() > 80).to_numpy(), refusal)
        return out


class SlowWhenSoldOut(StandInMarketplace):
    """Marketplace API that times out on items without stock, to exercise retries."""

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        if batch["payload"].str.contains("<Quantity>0</Quantity>", regex=False).any():
            raise TimeoutError("no answer")
        return super().__call__(batch)
