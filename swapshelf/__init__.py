"""Spark jobs that run and analyse a points-based book exchange.

Members earn a point for each copy they donate and spend a point for each copy they take.
"""

from swapshelf.session import build_session
from swapshelf.sources.dataset import Dataset, open_exchange
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import scratch_scope

__all__ = ["Dataset", "Exchange", "build_session", "open_exchange", "scratch_scope"]
