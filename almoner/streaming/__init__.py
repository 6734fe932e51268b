"""Streaming jobs that update the mart. Each takes a streaming DataFrame and starts a query.

Rows can arrive months late and none may be dropped, so no watermark could bound a state store.
Streaming state is kept in tables instead and committed together with the output.
"""

from almoner.streaming.feeds import Sink, read_feed
from almoner.streaming.late_parents import (
    expire_waiting,
    held_outcomes,
    hold_for_parents,
)
from almoner.streaming.loads import load_mart, maintain_people
from almoner.streaming.monitoring import feed_curation, keep_control_totals

__all__ = [
    "Sink",
    "expire_waiting",
    "feed_curation",
    "held_outcomes",
    "hold_for_parents",
    "keep_control_totals",
    "load_mart",
    "maintain_people",
    "read_feed",
]
