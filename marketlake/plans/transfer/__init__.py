"""Jobs that import from legacy stores and export data for users."""

from marketlake.plans.transfer.exports import (
    export_bars,
    export_daily_json,
    export_financials_wide,
    export_minute_parquet,
)
from marketlake.plans.transfer.files import (
    import_fx_files,
    import_history_files,
    import_store_folder,
    import_symbols_tsv,
    migrate_wide_state,
)
from marketlake.plans.transfer.migration import migrate_file_store

__all__ = [
    "export_bars",
    "export_daily_json",
    "export_financials_wide",
    "export_minute_parquet",
    "import_fx_files",
    "import_history_files",
    "import_store_folder",
    "import_symbols_tsv",
    "migrate_file_store",
    "migrate_wide_state",
]
