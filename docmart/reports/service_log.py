"""Processing status of the files on a share, derived from the service's logs and ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.operators.frames import union_all
from docmart.plans.importer import read_outcomes
from docmart.plans.polling import FAILED_COPIES
from docmart.plans.statistics import EVENTS
from docmart.sources.event_log import COPY
from docmart.sources.ledger_files import load_ledger
from docmart.sources.store import Store

_ACTION_SQL = """CASE
    WHEN outcome IS NOT NULL THEN outcome.status
    WHEN ledger_status IS NULL THEN if(copy_attempts > 0, 'copy_failed', 'ignored')
    ELSE if(copy_attempts > 0, 'waiting', 'adopted')
END"""


def summarize_share_actions(files: DataFrame, store: Store) -> DataFrame:
    """Return each file's action, copy attempts and ledger status, joined on ``source_path``."""
    copies = store.read(EVENTS, "type string, source string").filter(
        F.col("type") == COPY
    )
    outcome = F.struct("file_id", "status", "records_read")
    file_history = union_all(
        [
            copies.selectExpr("source AS source_path", "1 AS attempt"),
            store.read(FAILED_COPIES, "source_path string").selectExpr(
                "source_path", "1 AS attempt"
            ),
            load_ledger(store).select("source_path", "entry_id", "status"),
            read_outcomes(store).select("source_path", outcome.alias("outcome")),
        ]
    )
    status_by_path = file_history.groupBy("source_path").agg(
        F.expr("count(attempt) AS copy_attempts"),
        F.expr("max_by(status, entry_id) AS ledger_status"),
        F.expr("max(outcome) AS outcome"),
    )
    return files.join(status_by_path, "source_path", "left").selectExpr(
        "file_id",
        f"{_ACTION_SQL} AS action",
        "int(coalesce(copy_attempts, 0)) AS copy_attempts",
        "ledger_status",
        "coalesce(outcome.records_read, 0) AS records_read",
    )
