"""Supported datasets and their warehouse namespaces."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Names of the vehicle, equipment, qualifier, product and attribute datasets. Each dataset's
# landing folder has the same name.
DATASETS = ("VCDB", "EQUIPMENT", "QDB", "PCDB", "PADB")
VEHICLE_DATASET = "VCDB"

LIVE = "live"
HISTORY = "history"
SNAPSHOT = "snapshot"
TYPED = "typed"
AUDIT = "audit"
LAYERS = (LIVE, HISTORY, SNAPSHOT, TYPED, AUDIT)


def validate_dataset(dataset: str) -> str:
    """Return the dataset name, or raise ``ValueError`` if it isn't exactly one of ``DATASETS``."""
    if dataset not in DATASETS:
        raise ValueError(
            f"unknown dataset {dataset!r}; expected one of {', '.join(DATASETS)}"
        )
    return dataset


@dataclass(frozen=True)
class Namespace:
    """One layer of a dataset, stored in the warehouse as a catalog database."""

    dataset: str
    layer: str
    snapshot_date: date | None = None

    @classmethod
    def live(cls, dataset: str) -> Namespace:
        """Return the namespace of the published tables that consumers read."""
        return cls(dataset, LIVE)

    @classmethod
    def history(cls, dataset: str) -> Namespace:
        """Return the namespace of the most recently loaded tables, published or not."""
        return cls(dataset, HISTORY)

    @classmethod
    def snapshot(cls, dataset: str, snapshot_date: date) -> Namespace:
        """Return the namespace of the tables that were live just before that date's publish."""
        return cls(dataset, SNAPSHOT, snapshot_date)

    @classmethod
    def typed(cls, dataset: str) -> Namespace:
        """Return the namespace for typed copies of the all-string tables."""
        return cls(dataset, TYPED)

    @classmethod
    def audit(cls, dataset: str = "ALL") -> Namespace:
        """Return the namespace for quarantine and report tables, cross-dataset by default."""
        return cls(dataset, AUDIT)

    def table(self, name: str) -> Table:
        """Return a reference to a table in this namespace, whether or not it exists."""
        return Table(self, name)


@dataclass(frozen=True)
class Table:
    """The fully qualified name of a table or view."""

    namespace: Namespace
    name: str

    @property
    def dataset(self) -> str:
        """The dataset that owns the table."""
        return self.namespace.dataset

    def live_twin(self) -> Table:
        """Return the live table with the same dataset and name."""
        return Namespace.live(self.dataset).table(self.name)
