"""Registry of the jobs that run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlake import streaming
from marketlake.plans import (
    analytics,
    bars,
    companies,
    currencies,
    fundamentals,
    news,
    operations,
    quality,
    state,
    transfer,
)

JOB_MODULES = (
    operations,
    bars,
    currencies,
    fundamentals,
    companies,
    news,
    state,
    quality,
    transfer,
    analytics,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

# These jobs need more than a data directory: they require a lake, a backup or a directory of files.
MAINTENANCE_JOBS = frozenset(
    {
        "backup_folder",
        "backup_lake",
        "import_store_folder",
        "recover_live_tables",
        "restore_folder",
        "restore_lake",
        "verify_folder_backup",
    }
)
