"""Expected-result SQL (DuckDB dialect) for the school-statistics jobs that SQL can state."""

PENDING_INSTITUTIONS_SQL = """
SELECT DISTINCT title FROM institution_names n
WHERE title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM institutions i WHERE i.university = n.title)"""
