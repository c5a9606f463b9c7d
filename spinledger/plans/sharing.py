"""Materialise views once so that multiple reports in the same run can reuse them."""

from collections.abc import Callable, Hashable, Iterable
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame

from spinledger.sources.scratch import materialise
from spinledger.sources.store import Store


class SharingStore(Store):
    """A store that materialises each ``@shareable`` view on first use and caches the result."""

    def __init__(self, store: Store, input_tables: Iterable[str] = ()):
        super().__init__(store.__getitem__)
        self._reads = frozenset(input_tables)
        self._views: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, Lock] = {}

    def has(self, *tables: str) -> bool:
        """Return whether all ``tables`` are inputs of the run, so any view may depend on them."""
        return self._reads.issuperset(tables)

    def view(self, key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached view, building it if needed. Concurrent callers block until it is ready."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._views:
                self._views[key] = materialise(build())
            return self._views[key]


def shareable(view: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark ``view(store, *args)`` as cacheable. Use for views much smaller than their input."""

    @wraps(view)
    def wrapper(store: Store, *args: Hashable) -> DataFrame:
        if isinstance(store, SharingStore):
            return store.view((view, args), lambda: view(store, *args))
        return view(store, *args)

    return wrapper
