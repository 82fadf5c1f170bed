"""The nightly run, the run ledger, scripts, backups and recovery."""

from marketlake.plans.operations.backup import (
    backup_changed_files,
    full_backup,
    snapshot_tables,
)
from marketlake.plans.operations.folder_backup import (
    backup_folder,
    restore_folder,
    verify_folder_backup,
)
from marketlake.plans.operations.lake_backup import (
    backup_and_restore_tables,
    backup_lake,
    restore_lake,
)
from marketlake.plans.operations.ledger import run_health, run_ledger
from marketlake.plans.operations.nightly import nightly_run
from marketlake.plans.operations.recovery import (
    recover_damaged_series,
    recover_live_tables,
)
from marketlake.plans.operations.refreshes import refresh_selected_symbols
from marketlake.plans.operations.rewrite import rewrite_series

__all__ = [
    "backup_and_restore_tables",
    "backup_changed_files",
    "backup_folder",
    "backup_lake",
    "full_backup",
    "nightly_run",
    "recover_damaged_series",
    "recover_live_tables",
    "refresh_selected_symbols",
    "restore_folder",
    "restore_lake",
    "rewrite_series",
    "run_health",
    "run_ledger",
    "snapshot_tables",
    "verify_folder_backup",
]
