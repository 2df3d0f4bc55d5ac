"""Command-line interface. Arguments can also be read from a file, one per line, using ``@file``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from docmart import __version__, queries
from docmart.feeds import EXPORT_FEED, ITEM_FEED, SLIDE_FEED
from docmart.layout import Layout
from docmart.operators.merge import Duplicates
from docmart.plans import maintenance
from docmart.plans.importer import Importer
from docmart.plans.publishing import publish_permanent_views
from docmart.plans.service import IngestionService
from docmart.plans.statistics import STATISTICS
from docmart.reports.views import publish_views
from docmart.schemas import artifacts, corpus
from docmart.schemas.to_layout import layout_from_file
from docmart.scratch import Scratch
from docmart.session import open_session
from docmart.sources import ledger_files
from docmart.sources.files import Folder
from docmart.sources.hadoop import HadoopPath
from docmart.sources.store import Replace, Store

_BUILT_IN_FEEDS = {"export": EXPORT_FEED, "item": ITEM_FEED, "slide": SLIDE_FEED}
_SHOWN_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("docmart").setLevel(logging.INFO)
    try:
        options.run(options)
    except (FileNotFoundError, ValueError) as error:
        parser.error(str(error))


def _run_import(options: argparse.Namespace) -> None:
    """Import pending XML files from a folder."""
    importer = _create_importer(options)
    importer.import_folder(
        _resolve_existing_path(options.inbox), options.settle_seconds, options.recursive
    )
    _show_statistics(importer.store)


def _run_watch(options: argparse.Namespace) -> None:
    """Import a folder's backlog, then watch for new and modified files."""
    service = IngestionService(
        _create_importer(options),
        inbox=_folder(options.inbox, options.recursive),
        watch_seconds=options.interval,
        settle_seconds=options.settle_seconds,
    )
    _run_service(service, options)


def _poll(options: argparse.Namespace) -> None:
    """Poll a remote share, copying and importing new and modified files."""
    archives = {"imported": options.imported, "error": options.error}
    service = IngestionService(
        _create_importer(options),
        inbox=options.inbox and _folder(options.inbox),
        share=_folder(options.share, options.recursive),
        archives={
            name: _folder(location) for name, location in archives.items() if location
        },
        poll_seconds=options.interval,
        settle_seconds=options.settle_seconds,
    )
    if options.retry_failed:
        ledger_files.reset_failed_entries(service.importer.store)
    _run_service(service, options)


def _run_migrate_ledger(options: argparse.Namespace) -> None:
    """Migrate a ledger from a JSON array of entries, a list of file names, or both."""
    ledger_files.migrate_ledger(_open_store(options), options.entries, options.names)


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL statement against the store's tables and the standard views."""
    store = _open_store(options)
    for name in store:
        store.read(name).createOrReplaceTempView(f"`{name}`")
    publish_views(store.mart(_load_layout(options)))
    _write_or_show(store.spark.sql(options.statement), options.save)


def _publish(options: argparse.Namespace) -> None:
    """Register the tables and standard views in the Spark catalog, kept in sync with the store."""
    print(
        *publish_permanent_views(
            _open_store(options), _load_layout(options), options.database
        ),
        sep="\n",
    )


def _run_clear(options: argparse.Namespace) -> None:
    """Truncate the mart's tables, children before parents."""
    steps_df = maintenance.clear(
        _open_store(options), _load_layout(options), options.reset_ledger
    )
    _write_or_show(steps_df.orderBy("step"))


def _run_expire(options: argparse.Namespace) -> None:
    """Delete requisitions received before a cutoff date, cascading to their descendants."""
    _write_or_show(
        maintenance.expire_requisitions(_open_store(options), options.before)
    )


def _run_deduplicate(options: argparse.Namespace) -> None:
    """Remove duplicate rows created by repeated imports."""
    store = _open_store(options)
    removed_df = maintenance.deduplicate(store.mart(_load_layout(options)), store)
    _write_or_show(removed_df.groupBy("table_name").count())


def _run_reject_orphans(options: argparse.Namespace) -> None:
    """Quarantine orphan rows and their descendants."""
    store = _open_store(options)
    _write_or_show(maintenance.reject_orphans(store.mart(_load_layout(options)), store))


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files produced by batch writes."""
    _open_store(options).compact()


def _run_superseded(options: argparse.Namespace) -> None:
    """List folders no longer referenced by any table. They retain deleted rows until removed."""
    print(*_open_store(options).superseded_folders(), sep="\n")


def _run_model(options: argparse.Namespace) -> None:
    """Write summaries, relational models and example documents for a folder of XSD files."""
    store = _open_store(options)
    with Scratch(store.spark) as scratch:
        schema_files = corpus.read_schema_folder(
            _resolve_existing_path(options.schemas), scratch
        )
        corpus.write_summaries(schema_files, store)
        examples_df = artifacts.example_documents(
            artifacts.resolved_schemas(schema_files, scratch)
        )
        store.commit({"example_documents": Replace(examples_df, "json")})
        _write_or_show(
            artifacts.write_models(schema_files, store).groupBy("kind").count()
        )


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _write_or_show(
        queries.get_queries()[options.name](
            open_session(), _resolve_existing_path(options.data)
        ),
        options.save,
    )


def _run_list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in queries.get_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _open_store(options: argparse.Namespace) -> Store:
    return Store(open_session(), options.out)


def _load_layout(options: argparse.Namespace) -> Layout:
    if options.schema in _BUILT_IN_FEEDS:
        return _BUILT_IN_FEEDS[options.schema]
    return layout_from_file(open_session(), options.schema)


def _create_importer(options: argparse.Namespace) -> Importer:
    layout = (
        _load_layout(options).without_defaults()
        if options.keep_nulls
        else _load_layout(options)
    )
    return Importer(
        _open_store(options), layout, Duplicates(options.duplicates), options.audit
    )


def _resolve_existing_path(location: str) -> str:
    path = HadoopPath(open_session(), location)
    if not path.exists():
        raise FileNotFoundError(f"{location} does not exist")
    return path.qualified()


def _folder(location: str, recursive: bool = False) -> Folder:
    return Folder(open_session(), _resolve_existing_path(location), recursive)


def _run_service(service: IngestionService, options: argparse.Namespace) -> None:
    failure_count = service.run(cycles=1 if options.once else None)
    _show_statistics(service.importer.store)
    if failure_count:
        raise SystemExit(f"{failure_count} of the steps failed")


def _show_statistics(store: Store) -> None:
    if STATISTICS in store:
        store.read(STATISTICS).show(truncate=False, vertical=True)


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(_SHOWN_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument("--out", required=True, help="folder of the store")
    mart_parser = argparse.ArgumentParser(add_help=False, parents=[store_parser])
    mart_parser.add_argument(
        "--schema", default="export", help="an XSD file, 'export', 'item' or 'slide'"
    )
    import_parser = argparse.ArgumentParser(add_help=False, parents=[mart_parser])
    import_parser.add_argument(
        "--audit", action="store_true", help="record every decision as CSV"
    )
    import_parser.add_argument(
        "--recursive", action="store_true", help="read subfolders too"
    )
    import_parser.add_argument(
        "--settle-seconds",
        type=float,
        default=2,
        help="how long a file must stay unchanged",
    )
    import_parser.add_argument(
        "--keep-nulls", action="store_true", help="give missing values no default"
    )
    import_parser.add_argument(
        "--duplicates",
        choices=[mode.value for mode in Duplicates],
        default=Duplicates.WITHIN_ANCHOR.value,
        help="which equal records are stored only once (default: %(default)s)",
    )
    service_parser = argparse.ArgumentParser(add_help=False, parents=[import_parser])
    service_parser.add_argument(
        "--once", action="store_true", help="stop when nothing is waiting"
    )
    save_parser = argparse.ArgumentParser(add_help=False)
    save_parser.add_argument(
        "--save", help="new folder for the whole result; else its top is shown"
    )

    parser = argparse.ArgumentParser(
        "docmart", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_argument = add_command("import", _run_import, import_parser)
    add_argument("--inbox", required=True)
    add_argument = add_command("watch", _run_watch, service_parser)
    add_argument("--inbox", required=True)
    add_argument(
        "--interval",
        type=float,
        default=10,
        help="seconds between looks into the folder",
    )
    add_argument = add_command("poll", _poll, service_parser)
    add_argument("--share", required=True)
    add_argument(
        "--inbox",
        help="copy to this folder and watch it; by default, copy into the store",
    )
    add_argument(
        "--imported",
        help="folder of files imported earlier, which are not copied again",
    )
    add_argument(
        "--error",
        help="folder of files that failed earlier, which are not copied again",
    )
    add_argument(
        "--interval",
        type=int,
        help="seconds between polls: 300 by default, 30 at least",
    )
    add_argument(
        "--retry-failed", action="store_true", help="first take the failed files again"
    )
    add_argument = add_command("migrate-ledger", _run_migrate_ledger, store_parser)
    add_argument("--entries", help="file with a JSON array of entries")
    add_argument("--names", help="file with one name per line")
    add_argument = add_command("sql", _run_sql, mart_parser, save_parser)
    add_argument("statement")
    add_argument = add_command("publish", _publish, mart_parser)
    add_argument("--database", required=True)
    add_argument = add_command("clear", _run_clear, mart_parser)
    add_argument(
        "--reset-ledger",
        action="store_true",
        help="let the next poll take all files again",
    )
    add_argument = add_command("expire", _run_expire, store_parser)
    add_argument(
        "--before", type=date.fromisoformat, required=True, help="first day to keep"
    )
    add_command("deduplicate", _run_deduplicate, mart_parser)
    add_command("reject-orphans", _run_reject_orphans, mart_parser)
    add_command("compact", _compact, store_parser)
    add_command("superseded", _run_superseded, store_parser)
    add_argument = add_command("model", _run_model, store_parser)
    add_argument("--schemas", required=True, help="folder of XSD files")
    add_argument = add_command("query", _run_query, save_parser)
    add_argument("name", choices=queries.get_queries(), metavar="name")
    add_argument("--data", required=True, help="folder of the input tables")
    add_command("queries", _run_list_queries)
    return parser
