"""Jobs for the symbol table and company profiles."""

from marketlake.plans.companies.documents import (
    company_descriptions,
    info_change_history,
    load_info_month,
    refresh_company_info,
)
from marketlake.plans.companies.symbols import (
    lookup_symbol_profiles,
    mark_delisted,
    register_symbols,
    symbol_catalog,
    update_sectors_from_info,
)

__all__ = [
    "company_descriptions",
    "info_change_history",
    "load_info_month",
    "lookup_symbol_profiles",
    "mark_delisted",
    "refresh_company_info",
    "register_symbols",
    "symbol_catalog",
    "update_sectors_from_info",
]
