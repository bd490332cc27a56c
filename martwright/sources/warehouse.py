"""Write-audit-publish (WAP) for plain Parquet tables.

Spark cannot overwrite a table that it is reading, and an interrupted overwrite loses the table. A job therefore
writes to new directories and audits them, then atomically commits all of its tables through one small JSON
manifest::

    <root>/<namespace>/<table>/load=<time>-<id>/    immutable data, never modified or deleted
    <root>/_published/<version>.json                manifest of table directories and applied changes

A job that is interrupted or fails an audit has no visible effect. A warehouse supports one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.session import make_scratch_path
from martwright.sources import catalog
from martwright.sources.draft import Counts, Draft, StoredTable, replace
from martwright.sources.files import Folder

log = logging.getLogger(__name__)

_VERSIONS_GLOB = "_published/*.json"


@dataclass
class _AppliedChange:
    sequence: int
    counts: Counts
    tables: list[str]


@dataclass
class _Manifest:
    version: int = 0
    job: str = ""
    counts: Counts = field(default_factory=dict)
    tables: dict[str, StoredTable] = field(default_factory=dict)
    changes: dict[str, _AppliedChange] = field(default_factory=dict)
    catalog_names: dict[str, str] = field(default_factory=dict)
    derived_columns: dict[str, dict[str, str]] = field(default_factory=dict)


class Warehouse:
    """A set of tables under one root directory. ``name`` prefixes its databases in the session catalog."""

    def __init__(self, spark: SparkSession, root: str, name: str = "warehouse"):
        self.spark = spark
        self.root = Folder(spark, root)
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, make_scratch_path(spark, purpose), f"scratch_{purpose}")

    def tables(self) -> dict[str, StoredTable]:
        return self._published().tables

    def read(self, table: str, or_empty: StructType | str | None = None) -> DataFrame:
        """Read the latest published version, as in ``Draft.read``. Later changes do not affect the result."""
        return self.snapshot().read(table, or_empty)

    def snapshot(self) -> Draft:
        """Return a snapshot of the published tables, for consistent reads across several of them."""
        return Draft(self.spark, self.root, self.tables())

    def store(self, tables: Mapping[str, DataFrame]) -> Counts:
        """Create or replace several tables atomically."""

        def store_tables(draft: Draft) -> Counts:
            return draft.write(*[replace(name, df) for name, df in tables.items()])

        return self.apply(store_tables)

    def apply(
        self,
        job: Callable[..., Counts],
        *args,
        change_id: str | None = None,
        sequence: int = 0,
        **kwargs,
    ) -> Counts:
        """Run ``job(draft, *args, **kwargs)``, publish its writes, and return its counts.

        A ``change_id`` makes the call idempotent: repeated calls only return the counts of the first run.
        Batches in a series share one id and are numbered by an increasing ``sequence``.
        """
        manifest = self._published()
        change = manifest.changes.get(change_id)
        if change is None or change.sequence < sequence:
            draft = Draft(self.spark, self.root, manifest.tables)
            counts = job(draft, *args, **kwargs)
            changed_tables = [
                name
                for name, table in draft.tables.items()
                if table != manifest.tables.get(name)
            ]
            change = _AppliedChange(sequence, counts, changed_tables)
            manifest.tables = draft.tables
            if change_id:
                manifest.changes[change_id] = change
            self._publish(
                manifest, change_id or getattr(job, "__name__", "job"), counts
            )
        # Refresh the views even for an already applied change, in case that run died right after publishing.
        self._bind(manifest, change.tables)
        return change.counts

    def catalog_name(self, table: str) -> str:
        """Return the SQL name of a table or view: ``mart.cases`` becomes ``<warehouse name>_mart.cases``."""
        return f"{self.name}_{table}"

    def expose(
        self, *tables: str, derived: Mapping[str, dict[str, str]] | None = None
    ) -> None:
        """Register tables as SQL views under their ``catalog_name`` and refresh them after every later change.

        ``derived`` maps each table to Spark SQL expressions for columns required even if a stored version lacks them.
        """
        manifest = self._published()
        if missing := set(tables) - set(manifest.tables):
            raise KeyError(
                f"No table {', '.join(sorted(missing))} in {self.root.location}"
            )
        manifest.catalog_names |= {table: self.catalog_name(table) for table in tables}
        manifest.derived_columns |= derived or {}
        self._publish(manifest, "expose", {})
        self._bind(manifest, tables)

    def create_views(self, views: Mapping[str, str]) -> None:
        """Create or replace catalog views over exposed tables. ``views`` maps ``namespace.view`` to Spark SQL."""
        catalog.create_views(
            self.spark,
            self.root,
            {self.catalog_name(name): sql for name, sql in views.items()},
        )

    def history(self) -> list[tuple[str, Counts]]:
        """Return the change id (or job name, if it has none) and counts of each published change, oldest first."""
        return [
            (manifest.job, manifest.counts)
            for manifest in map(self._read_version, self.root.matching(_VERSIONS_GLOB))
        ]

    def unused_loads(self) -> list[str]:
        """List load directories that no table references. A retention policy may delete them while no job runs."""
        referenced_loads = {
            load for table in self.tables().values() for load in table.loads
        }
        return [
            self.root.path(load)
            for load in self.root.matching("*/*/load=*")
            if load not in referenced_loads
        ]

    def _bind(self, manifest: _Manifest, tables: Iterable[str]) -> None:
        views = {
            manifest.catalog_names[name]: catalog.build_select_sql(
                self.root, manifest.tables[name], manifest.derived_columns.get(name, {})
            )
            for name in tables
            if name in manifest.catalog_names
        }
        catalog.create_views(self.spark, self.root, views)

    def _published(self) -> _Manifest:
        latest = self.root.matching(_VERSIONS_GLOB, last_only=True)
        return self._read_version(latest[0]) if latest else _Manifest()

    def _read_version(self, path: str) -> _Manifest:
        manifest = _Manifest(**json.loads(self.root.read_text(path)))
        manifest.tables = {
            name: StoredTable(**table) for name, table in manifest.tables.items()
        }
        manifest.changes = {
            name: _AppliedChange(**change) for name, change in manifest.changes.items()
        }
        return manifest

    def _publish(self, manifest: _Manifest, job_name: str, counts: Counts) -> None:
        """Commit the next version. Raises ``FileExistsError`` if another writer did since ``manifest`` was read."""
        manifest.version, manifest.job, manifest.counts = (
            manifest.version + 1,
            job_name,
            counts,
        )
        self.root.create_text(
            _VERSIONS_GLOB.replace("*", f"{manifest.version:010d}"),
            json.dumps(asdict(manifest)),
        )
        log.info("%s: %s", job_name, counts)
