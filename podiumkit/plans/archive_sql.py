"""The extended archive and the updated layers stated in DuckDB SQL, for the tests."""

from __future__ import annotations

from podiumkit.plans.pipeline_sql import PUBLISH_LAYERS
from podiumkit.schemas import RESULT_COLUMNS

_COLUMNS = ", ".join(RESULT_COLUMNS)
_SAME = " AND ".join(f"m.{c} IS NOT DISTINCT FROM e.{c}" for c in RESULT_COLUMNS)

ARCHIVE_FEED_RESULTS = f"""SELECT {_COLUMNS} FROM event_results
UNION ALL
SELECT {_COLUMNS} FROM (
    SELECT * FROM result_feed QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY landed_at) = 1
) m
WHERE NOT EXISTS (SELECT 1 FROM event_results e WHERE {_SAME})"""

_AFTER = PUBLISH_LAYERS.replace("event_results", f"({ARCHIVE_FEED_RESULTS})")

UPDATE_LAYERS_WITH_FEED = f"""SELECT layer, table_name, b.row_count AS rows_before, a.row_count AS rows_after
FROM ({PUBLISH_LAYERS}) b JOIN ({_AFTER}) a USING (layer, table_name)"""
