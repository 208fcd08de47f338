"""Type 2 slowly changing dimensions on PySpark and Parquet."""

from dimledger.operators.changes import change_set, change_summary
from dimledger.operators.merge import apply_load
from dimledger.operators.structure import StructureError
from dimledger.operators.validation import validate
from dimledger.plans.load import RunReport, load, load_table
from dimledger.plans.procedure import call_load
from dimledger.session import build_session
from dimledger.sources.stage import CsvFormat, Stage
from dimledger.sources.tables import Buckets, ConflictError, Table
from dimledger.spec import FAR_FUTURE, HistorySpec, Mode

__all__ = [
    "FAR_FUTURE",
    "Buckets",
    "ConflictError",
    "CsvFormat",
    "HistorySpec",
    "Mode",
    "RunReport",
    "Stage",
    "StructureError",
    "Table",
    "apply_load",
    "build_session",
    "call_load",
    "change_set",
    "change_summary",
    "load",
    "load_table",
    "validate",
]
