"""Bank-statement ingestion, categorisation, review and analytics on PySpark."""

from ledgerline.plans.tables import Tables
from ledgerline.sources.catalog import Namespace

__all__ = ["Namespace", "Tables"]
__version__ = "0.1.0"
