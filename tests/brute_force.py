"""Brute-force reference implementations of computations that are hard to express in SQL."""

import csv
import io
import re
import statistics
from datetime import datetime

from fieldops.channels import CHANNEL_HEADERS

MISSING = {"", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "nan", "None"}


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def sigma_clip(values: list[int]) -> tuple:
    """Apply upper 3-sigma clipping until convergence. Return (count, inlier count, iterations, mean, threshold)."""
    inliers, iterations = values, 0
    while True:
        mean = statistics.fmean(inliers)
        threshold = (
            mean + 3 * statistics.stdev(inliers) if len(set(inliers)) > 1 else None
        )
        if threshold is None or max(inliers) < threshold:
            return len(values), len(inliers), iterations, mean, threshold
        inliers, iterations = [
            value for value in inliers if value < threshold
        ], iterations + 1


def read_csv_file(channel: str, content: bytes | None) -> tuple[str, list[tuple]]:
    """Parse a file with Python's ``csv`` module. Return its status and rows of record_no plus the eleven fields."""
    if channel not in CHANNEL_HEADERS:
        return "unknown_channel", []
    text = (
        (content or b"")
        .decode("utf-8", "ignore")
        .removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    )
    records = [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if record
    ]
    if not records:
        return "unreadable", []
    header, *data = records
    if not set(CHANNEL_HEADERS[channel]) <= set(header):
        return "missing_columns", []
    rows = []
    for record_no, record in enumerate(data, start=1):
        if len(record) <= len(header):
            fields = [
                (record + [""] * len(header))[header.index(name)]
                for name in CHANNEL_HEADERS[channel]
            ]
            rows.append(
                (record_no, *(None if field in MISSING else field for field in fields))
            )
    return "ok", rows


def parse_time(text: str | None) -> datetime | None:
    digit_mask = re.sub(r"\.9{1,6}\Z", ".9", re.sub("[0-9]", "9", text or ""))
    formats = {
        "9999-99-99": "%Y-%m-%d",
        "99/99/9999 99:99": "%d/%m/%Y %H:%M",
        "99/99/9999 99:99:99": "%d/%m/%Y %H:%M:%S",
    }
    for separator in " T":
        for time_mask, time_format in {
            "99:99": "%H:%M",
            "99:99:99": "%H:%M:%S",
            "99:99:99.9": "%H:%M:%S.%f",
        }.items():
            formats[f"9999-99-99{separator}{time_mask}"] = (
                f"%Y-%m-%d{separator}{time_format}"
            )
    try:
        return datetime.strptime(text, formats[digit_mask])
    except (KeyError, ValueError):
        return None
