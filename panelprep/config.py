"""Tuning knobs that decide how per-entity work is spread over a cluster."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScaleConfig:
    """Parameters for skew handling.

    hot_rows
        An entity with more rows than this is *hot*: its rows are cut into
        ordered segments so that no single task holds the whole entity, and
        its statistics are computed by distributed aggregation instead of a
        window over one partition.
    chunk_rows
        Target number of rows per segment of a hot entity.
    task_rows
        Rows per task, on average, when rows are grouped by entity.  More rows
        make more tasks, so that the memory of one doesn't grow with the table.
    max_hot_keys
        Upper bound on the number of entities treated as hot.  The hot-key
        table is broadcast, so this bounds its size.  Entities beyond the
        bound are smaller than every chosen hot entity, hence each holds at
        most ``rows / max_hot_keys`` rows.
    max_segments
        Upper bound on the segments of one hot entity (bounds the broadcast
        carry tables at ``max_hot_keys * max_segments`` rows).
    quantile_accuracy
        Accuracy of the approximate quantile sketch used to bracket exact
        medians of hot entities; the exact candidates left inside the bracket
        number about ``8 * rows / quantile_accuracy`` per entity.
    """

    hot_rows: int = 50_000
    chunk_rows: int = 50_000
    task_rows: int = 100_000
    max_hot_keys: int = 4096
    max_segments: int = 100_000
    quantile_accuracy: int = 10_000


DEFAULT = ScaleConfig()
