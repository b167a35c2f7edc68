"""The forecast ledger: a persistent history of forecasts, stored in batches."""

from stockwright.ledger.intake import BatchOptions
from stockwright.ledger.ledger import ForecastLedger, Receipt, UploadRefused
from stockwright.ledger.uploads import Sheets

__all__ = ["BatchOptions", "ForecastLedger", "Receipt", "Sheets", "UploadRefused"]
