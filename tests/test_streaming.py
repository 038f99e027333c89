"""Structured Streaming runners against the batch final tables.

Rows are delivered one per file with rising modification times. Each run is stopped half-way and restarted
from its checkpoint to show nothing is skipped or repeated.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from eventlens.plans import replays
from eventlens.plans.feeds import ingest_feed, quarantine_feed, read_text_lines
from eventlens.streaming import runners

SHOP = pa.schema([("user_id", pa.int64()), ("item_id", pa.int64()), ("category_id", pa.int32()),
                  ("behavior", pa.string()), ("epoch_s", pa.int64()), ("seq", pa.int64())])

# Made-up shop events in arrival order: (user_id, item_id, behavior, epoch_s).
# Row 4 is replayed as row 7.
EVENTS = [
    (1, 10, "pv", 100), (2, 10, "pv", 200), (1, 11, "cart", 3500), (3, 12, "pv", 3590),
    (1, 10, "pv", 3650), (2, 11, "pv", 3000), (None, 12, "pv", 3700), (4, 13, "buy", 7300),
    (5, 10, "pv", 3599), (6, 10, "pv", 7400), (6, 10, "pv", 7400), (7, 14, None, 7450),
    (8, 15, "cart", 99_999), (8, 15, "cart", 99_999),
]
REPLAYS = {7: 4}  # seq 7 is a second delivery of seq 4


def _rows():
    out = []
    for i, (u, item, b, t) in enumerate(EVENTS):
        seq = REPLAYS.get(i, i)
        src = EVENTS[REPLAYS[i]] if i in REPLAYS else (u, item, b, t)
        out.append({"user_id": src[0], "item_id": src[1], "category_id": 1, "behavior": src[2],
                    "epoch_s": src[3], "seq": seq})
    return out


def _deliver(folder: str, rows: list[dict], start: int) -> None:
    for k, r in enumerate(rows):
        path = os.path.join(folder, f"part-{start + k:05d}.parquet")
        pq.write_table(pa.Table.from_pylist([r], schema=SHOP), path)
        os.utime(path, (1_000_000 + start + k, 1_000_000 + start + k))


def _as_rows(pdf: pd.DataFrame, cols: list[str]) -> Counter:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    return Counter(map(tuple, pdf.itertuples(index=False, name=None)))


def _two_runs(start_query, folder: str, rows: list[dict]) -> None:
    half = len(rows) // 2
    _deliver(folder, rows[:half], 0)
    start_query().awaitTermination()
    _deliver(folder, rows[half:], half)
    start_query().awaitTermination()


def test_dedup_stream_passes_each_offset_once(spark):
    work = tempfile.mkdtemp(prefix="stream-dedup-")
    src, out, ckpt, table = (os.path.join(work, d) for d in ("in", "out", "ckpt", "table"))
    os.makedirs(src)
    rows = _rows()
    _two_runs(lambda: runners.dedup_replays(spark, src, out, ckpt, files_per_batch=1), src, rows)
    os.makedirs(table)
    pq.write_table(pa.Table.from_pylist(rows, schema=SHOP), os.path.join(table, "shop_events.parquet"))
    cols = [f.name for f in SHOP]
    got = _as_rows(spark.read.parquet(out).toPandas(), cols)
    want = _as_rows(replays.stream_replay_dedup(spark, table).toPandas(), cols)
    assert got == want
    assert sum(got.values()) == len(rows) - len(REPLAYS)


# Made-up login files; some lines are broken on purpose (wrong field count,
# bad numbers, an empty line, a trailing CR).
LOGIN_FILES = {
    "a.csv": "1,10.0.0.1,fail,100\n2,10.0.0.2,success,101\r\n\n3,x,fail\n",
    "b.csv": "4,10.0.0.4,fail,1O2\n5,,fail,103\n+6,10.0.0.6,,104\n",
    "c.csv": "7,10.0.0.7,fail,105,extra\n-8,10.0.0.8,fail,106",
}


def test_ingest_files_stream_is_exactly_once(spark):
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    src, valid, bad, ckpt = (os.path.join(work, d) for d in ("in", "valid", "bad", "ckpt"))
    os.makedirs(src)
    names = sorted(LOGIN_FILES)

    def land(batch):
        for k, name in enumerate(batch):
            path = os.path.join(src, name)
            with open(path, "w", newline="") as fh:
                fh.write(LOGIN_FILES[name])
            t = 1_000_000 + names.index(name)
            os.utime(path, (t, t))

    def run():
        runners.ingest_files(spark, "login", src, valid, bad, ckpt, files_per_batch=1).awaitTermination()

    land(names[:1])
    run()
    land(names[1:])
    run()
    run()
    lines = read_text_lines(spark, src)
    cols = ["file_name", "line_no", "user_id", "ip", "event_type", "epoch_s"]
    got = _as_rows(spark.read.parquet(valid).toPandas(), cols)
    want = _as_rows(ingest_feed(lines, "login").toPandas(), cols)
    assert got == want
    assert sum(got.values()) == 5
    qcols = ["file_name", "line_no", "reason"]
    got_bad = _as_rows(spark.read.parquet(bad).toPandas(), qcols)
    want_bad = _as_rows(quarantine_feed(lines, "login").toPandas(), qcols)
    assert got_bad == want_bad
    assert sum(got_bad.values()) == 4
