"""PySpark jobs that turn messy files into audited data marts, document collections and graphs."""

from martwright.session import build_session
from martwright.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
