"""DuckDB SQL equivalents of the manifest jobs."""

from spendloom.common_sql import LISTED_FILES_CTE, REPORTED_FILES_CTE

MANIFEST_UPDATE = f"""
WITH {LISTED_FILES_CTE}, {REPORTED_FILES_CTE}
SELECT object_key, object_key NOT IN (SELECT object_key FROM listed) AS newly_added
FROM (SELECT object_key FROM listed UNION SELECT object_key FROM reported)
"""

MANIFEST_IMPORT = f"""
WITH {LISTED_FILES_CTE}
SELECT object_key, min(written_at) AS first_listed_at, max(written_at) AS last_listed_at,
       count(DISTINCT version_id) AS version_count, object_key IN (SELECT object_key FROM landed_files) AS still_stored
FROM listed GROUP BY object_key
"""
