"""Publish, capture and reconcile row-level changes of a keyed table with Apache Spark."""

from changeflow.contract import Commit, Contract
from changeflow.session import build_session
from changeflow.sources.endpoints import Endpoint

__all__ = ["Commit", "Contract", "Endpoint", "build_session"]
