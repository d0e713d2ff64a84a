"""The backlog is worked off once per URL, politely, and taken up after a stop."""

import os
import tempfile
import time

import pytest

from fuelcast.operators import fetching


def test_stopped_run_is_taken_up(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="fetches-")
    path, log = f"{folder}/answers", f"{folder}/log"
    os.mkdir(log)

    def fetcher(url):
        # A stand-in for the web: notes each request in a file and fails for some pages.
        with open(f"{log}/{time.time_ns()}-{os.getpid()}", "w") as f:
            f.write(f"{time.time()} {url}")
        if url.endswith("3"):
            raise OSError("no answer")
        return 200, url.encode()

    urls = [f"http://{host}.example/{i}" for host in ("hot", "hot", "b", "c") for i in range(7)] + [None]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    real, calls = fetching.append_stage, []

    def stops(answers, to):
        calls.append(to)
        if len(calls) == 3:
            raise KeyboardInterrupt
        real(answers, to)

    monkeypatch.setattr(fetching, "append_stage", stops)
    with pytest.raises(KeyboardInterrupt):
        fetching.fetch_once(frame, fetcher, path, pause=0.2, per_round=2)
    assert 0 < len(os.listdir(log)) < 21
    got = {r["url"]: (r["status"], r["content"]) for r in fetching.fetch_once(frame, fetcher, path, pause=0.2, per_round=2).collect()}
    assert got == {u: (None, None) if u.endswith("3") else (200, u.encode()) for u in urls if u}
    requests = []
    for name in os.listdir(log):
        with open(f"{log}/{name}") as f:
            at, url = f.read().split()
            requests.append((url.split("/")[2], float(at), url))
    requests.sort()
    assert len(requests) == len({u for _, _, u in requests}) == 21
    assert all(b[1] - a[1] >= 0.19 for a, b in zip(requests, requests[1:]) if a[0] == b[0])
    # All answers are there, so nothing is requested any more.
    assert fetching.fetch_once(frame, None, path).count() == 21
