"""Brute-force versions of the queries in plain Python/pandas, for small tables only."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq


def table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def messages(folder: str, topic: str | None = "logs.app") -> pd.DataFrame:
    """One row per distinct message, payload decoded."""
    df = table(folder, "log_messages")
    if topic is not None:
        df = df[df["topic"] == topic]
    df = df.drop_duplicates(["topic", "kafka_partition", "kafka_offset"])
    df = df.assign(
        text=[None if v is None else bytes(v).decode("utf-8", "replace") for v in df["value"]],
        arrival_ts=pd.to_datetime(df["kafka_ts"], utc=True),
    )
    return df.reset_index(drop=True)
