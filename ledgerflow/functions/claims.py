"""The medical-hospital claims account pattern that scopes the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL LIKE pattern of the claims accounts: "known or notified events/claims"
# followed by "medical-hospital". One space after the slash; no accents, so
# accented spellings (MÉDICO) do not match.
CLAIMS_PATTERN = "%EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS%MEDICO HOSPITALAR%"

# The same pattern after accent folding, lower-casing and removal of all
# whitespace; used to find descriptions the strict pattern misses.
FOLDED_CLAIMS_PATTERN = "%eventos/sinistrosconhecidosouavisados%medicohospitalar%"


def matches_claims(descricao: Column | str = "descricao", pattern: str = CLAIMS_PATTERN) -> Column:
    """Case-insensitive LIKE (accents and spaces count); null never matches."""
    c = F.col(descricao) if isinstance(descricao, str) else descricao
    return F.coalesce(c.ilike(pattern), F.lit(False))
