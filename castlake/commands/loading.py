"""Commands that copy, build and back up whole tables."""

from castlake.catalog import (
    ACTORS,
    FILM_ACTORS,
    FILM_CATEGORY,
    FILMS,
    SOURCE_NAMES,
    SOURCE_TABLES,
)
from castlake.commands.output import write_or_show
from castlake.operators.profiling import compute_control_totals_by_table
from castlake.plans.backups import (
    build_column_report,
    restore_dump_as_text,
    restore_dump,
    build_restore_report,
)
from castlake.plans.documentation import document_models
from castlake.plans.elt import build_models, publish_tested_film_ratings, run_elt
from castlake.plans.estimates import sample_catalog
from castlake.plans.models import FILM_RATINGS
from castlake.plans.typed_inserts import seed_database
from castlake.sources.dumps import DumpFolder, read_script
from castlake.sources.replication import (
    read_tables,
    replicate_database,
    snapshot_database,
)
from castlake.sources.tables import Destination, Source, scan_source
from castlake.sources.warehouse import Warehouse


def elt(
    source: Source, destination: Destination, title: str, run_id: str | None
) -> None:
    """Replicate the five source tables and rebuild the models from the replica."""
    write_or_show(
        compute_control_totals_by_table(run_elt(source, destination, title, run_id))
    )


def replicate(
    source: Source, destination: Destination, tables: list[str] | None
) -> None:
    """Copy tables unchanged and show a replication report."""
    write_or_show(replicate_database(source, destination, tables))


def snapshot(source: Source, destination: Destination) -> None:
    """Snapshot the source tables as of a single commit, using the source's transaction log."""
    print(
        f"copied as of journal entry {snapshot_database(source, destination, SOURCE_TABLES)}"
    )


def transform(source: Source, destination: Destination, title: str) -> None:
    """Rebuild the models from tables that are already loaded."""
    write_or_show(
        compute_control_totals_by_table(build_models(source, destination, title))
    )


def publish(source: Source, destination: Destination) -> None:
    """Publish the film ratings rows that pass their data tests, and quarantine the rest."""
    publish_tested_film_ratings(scan_source(source, FILM_RATINGS), destination)


def seed(source: Source, warehouse: Warehouse) -> None:
    """Create the catalog's tables with new serial keys, quarantining invalid rows."""
    seed_database(read_tables(source, SOURCE_NAMES), SOURCE_TABLES, warehouse)
    write_or_show(compute_control_totals_by_table(read_tables(warehouse)))


def sample(source: Source, destination: Destination, fraction: float) -> None:
    """Write a random sample of films and their related rows for development."""
    specs = (FILMS, FILM_ACTORS, ACTORS, FILM_CATEGORY)
    sample_catalog(
        *(scan_source(source, spec.name) for spec in specs), destination, fraction
    )


def dump(path: str, source: Source, tables: list[str] | None) -> None:
    """Write tables as a plain-text dump, which can be read back as dump:PATH."""
    DumpFolder(source.spark, path).write(read_tables(source, tables))


def restore(path: str, destination: Destination, tables: list[str] | None) -> None:
    """Restore the source tables from an SQL script with COPY blocks."""
    specs_by_name = dict(zip(SOURCE_NAMES, SOURCE_TABLES))
    specs = [specs_by_name[name] for name in tables or SOURCE_NAMES]
    restore_dump(read_script(destination.spark, path), destination, specs)
    write_or_show(build_restore_report(destination, specs))


def restore_any(path: str, destination: Destination) -> None:
    """Restore every table from an SQL script with COPY blocks, loading columns as strings."""
    tables = restore_dump_as_text(read_script(destination.spark, path), destination)
    write_or_show(build_column_report(destination, tables))


def document(source: Source, warehouse: Warehouse) -> None:
    """Write a data catalog of the warehouse's models and their upstream source tables."""
    write_or_show(document_models(source, warehouse))


COMMANDS = (
    *(elt, replicate, snapshot, transform, publish, document),
    *(seed, sample, dump, restore, restore_any),
)
