"""Build small landing folders of event files for streaming tests."""

from __future__ import annotations

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def event_text(seconds: float) -> str:
    t = EPOCH + datetime.timedelta(seconds=seconds)
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")


def payload(seconds, category, amount, **extra) -> str:
    body = {"timestamp": event_text(seconds), "category": category, "amount": amount}
    body.update(extra)
    return json.dumps(body)


def land(folder: str, files: list[list[tuple]], first_index: int = 0, offset_start: int = 0) -> int:
    """Write each list of (payload, arrival seconds) as one Parquet file, with rising modification times.

    Returns the next free log offset.
    """
    os.makedirs(folder, exist_ok=True)
    offset = offset_start
    for i, rows in enumerate(files, start=first_index):
        name = f"events-{i:04d}.jsonl"
        offsets, arrivals, payloads = [], [], []
        for text, arrival in rows:
            offsets.append(offset)
            arrivals.append(EPOCH + datetime.timedelta(seconds=arrival))
            payloads.append(text)
            offset += 1
        table = pa.table(
            {
                "log_offset": pa.array(offsets, pa.int64()),
                "ingest_file": pa.array([name] * len(rows), pa.string()),
                "arrival_time": pa.array(arrivals, pa.timestamp("us", tz="UTC")),
                "payload": pa.array(payloads, pa.string()),
            }
        )
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + 60 * i
        os.utime(path, (stamp, stamp))
    return offset
