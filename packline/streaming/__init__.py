"""Incremental versions of three jobs on Structured Streaming.

Each job reads a table as a stream of files, keeps exact running totals in
the state store (line ids already counted, sums per group), and writes each
micro-batch's changed groups to an update log; reading the log keeps the
newest version of every group. The checkpoint and the log live in the
shared work folder, so a stopped job restarts where it left off without
losing or double-counting rows.
"""

from packline.streaming.jobs import (
    compact_dump_hourly,
    compact_reception_plant_day,
    compact_stock_on_hand,
    dump_hourly,
    read_dump_hourly,
    read_reception_plant_day,
    read_stock_on_hand,
    reception_pallets,
    start_dump_hourly,
    start_reception_plant_day,
    start_stock_on_hand,
    stock_on_hand,
)

__all__ = [
    "compact_dump_hourly",
    "compact_reception_plant_day",
    "compact_stock_on_hand",
    "dump_hourly",
    "read_dump_hourly",
    "read_reception_plant_day",
    "read_stock_on_hand",
    "reception_pallets",
    "start_dump_hourly",
    "start_reception_plant_day",
    "start_stock_on_hand",
    "stock_on_hand",
]
