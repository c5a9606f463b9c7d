"""Sales and customer analytics for an online music store, on Spark."""

from spinledger.session import build_session
from spinledger.settings import Period
from spinledger.sources.schemas import SchemaError
from spinledger.sources.store import FolderStore, Store
from spinledger.sources.upserts import read_incremental, superseded_folders

__all__ = [
    "FolderStore",
    "Period",
    "SchemaError",
    "Store",
    "build_session",
    "read_incremental",
    "superseded_folders",
]
