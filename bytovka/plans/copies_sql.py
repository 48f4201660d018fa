"""Reference SQL (DuckDB dialect) for the copy jobs in ``copies.py``.

A faithful copy holds exactly the source's rows, so the expected report follows
from the source counts alone. The tests run both and compare.
"""

from __future__ import annotations

# Replace-mode copy: each target reads back with its source's row count.
COPY_LISTING_TABLES = """
WITH counts AS (
    SELECT 'flats' AS table_name, (SELECT count(*) FROM flats) AS n
    UNION ALL
    SELECT 'rentals', (SELECT count(*) FROM rentals)
)
SELECT table_name, n AS source_rows, n AS target_rows, true AS match FROM counts
UNION ALL
SELECT 'all', sum(n), sum(n), true FROM counts
"""

# Append to a target holding one prior copy: it reads back with twice the source's rows.
RECONCILE_APPEND_COPY = """
WITH counts AS (
    SELECT 'flats' AS table_name, (SELECT count(*) FROM flats) AS n
    UNION ALL
    SELECT 'rentals', (SELECT count(*) FROM rentals)
)
SELECT table_name, n AS prior_rows, n AS source_rows, 2 * n AS target_rows, true AS match FROM counts
UNION ALL
SELECT 'all', sum(n), sum(n), 2 * sum(n), true FROM counts
"""

# Loose copy conformed back to the table schema: every row equals its original.
CONFORM_LOOSE_COPY = """
SELECT 'flats' AS table_name, count(*) AS rows, count(*) AS equal_rows FROM flats
UNION ALL
SELECT 'rentals', count(*), count(*) FROM rentals
"""
