"""A file-backed stand-in for the service, used by the source tests (no network).

Its answers come from a JSON file the test writes; every project and
archive in it is made up for the tests.
"""

from __future__ import annotations

import base64
import io
import json
import zipfile


class FileService:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as fh:
            self.data = json.load(fh)

    def fetch(self, method, resource, params=None, body=None):
        params = params or {}
        if resource in ("firms", "products"):
            return json.dumps(self.data[resource]).encode()
        if resource == "projects":
            rows = self.data["projects"]
            if params.get("status"):
                wanted = {s.lower() for s in params["status"].split(",")}
                rows = [r for r in rows if str(r.get("status", "")).lower() in wanted]
            col = params.get("date_type") or "created_at"
            lo, hi = params.get("start_date"), params.get("end_date")
            rows = [r for r in rows if (lo is None or (r.get(col) or "") >= lo)
                    and (hi is None or (r.get(col) or "")[:10] <= hi)]
            return json.dumps(rows).encode()
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            key = "ids:" + ",".join(body["project_ids"]) if body else params["start_date"]
            for name, b64 in self.data["archives"].get(key, []):
                if params.get("exclude_notes") == "true" and "/notes/" in name:
                    continue
                zf.writestr(name, base64.b64decode(b64))
        return buf.getvalue()


class DownloadService(FileService):
    """Hands out archives as downloads only, a few bytes at a time."""

    def fetch(self, method, resource, params=None, body=None):
        raise AssertionError("an archive was asked for as a whole")

    def download(self, out, method, resource, params=None, body=None):
        payload = super().fetch(method, resource, params, body)
        for k in range(0, len(payload), 7):
            out.write(payload[k:k + 7])
