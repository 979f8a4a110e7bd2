"""Declared schemas and readers/writers for the retention input tables."""

from staywise.sources.schemas import (
    COMPANY_SCHEMA,
    INSTITUTION_NAME_SCHEMA,
    INSTITUTION_PAGE_SCHEMA,
    INSTITUTION_SCHEMA,
    LEMMA_SCHEMA,
    PROFILE_SCHEMA,
    WORD_VECTOR_SCHEMA,
)
from staywise.sources.tables import (
    TableFolder,
    read_companies,
    read_company_snapshots,
    read_institution_names,
    read_institution_pages,
    read_institutions,
    read_lemmas,
    read_profile_snapshots,
    read_profiles,
    read_word_vectors,
)
from staywise.sources.institution_csv import (
    append_institution_stats,
    read_institution_csv,
    write_institution_csv,
)

__all__ = [
    "COMPANY_SCHEMA",
    "INSTITUTION_NAME_SCHEMA",
    "INSTITUTION_PAGE_SCHEMA",
    "INSTITUTION_SCHEMA",
    "LEMMA_SCHEMA",
    "PROFILE_SCHEMA",
    "WORD_VECTOR_SCHEMA",
    "TableFolder",
    "append_institution_stats",
    "read_companies",
    "read_company_snapshots",
    "read_institution_csv",
    "read_institution_names",
    "read_institution_pages",
    "read_institutions",
    "read_lemmas",
    "read_profile_snapshots",
    "read_profiles",
    "read_word_vectors",
    "write_institution_csv",
]
