"""Column functions shared by the jobs."""

from ledgerflow.functions.claims import CLAIMS_PATTERN, matches_claims
from ledgerflow.functions.text import (
    basename,
    collapse_space,
    csv_field,
    csv_record,
    latin1,
    normalize_amount_fields,
    parse_csv_fields,
    resolve_url,
    ustrip,
)

__all__ = [
    "CLAIMS_PATTERN", "matches_claims", "basename", "collapse_space", "csv_field",
    "csv_record", "latin1", "normalize_amount_fields", "parse_csv_fields",
    "resolve_url", "ustrip",
]
