"""Clickstream analytics for online shops, built on PySpark."""

from shoptrail.model import Clickstream
from shoptrail.session import build_session
from shoptrail.sources.inputs import open_clickstream

__all__ = ["Clickstream", "build_session", "open_clickstream"]
