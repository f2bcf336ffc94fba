"""DuckDB SQL for the crawler worklists that do not require page parsing."""

from ridgebeam.plans.permits_sql import ADU_CANDIDATES_SQL, ADU_PERMIT_TAGS_SQL


def listings_sql(lines_table: str) -> str:
    """Return SQL that parses the valid listings from a table of numbered lines."""
    return rf"""
    SELECT line_no, fields[1] AS name,
           TRY_CAST(regexp_extract(fields[2], '^[+-]?[0-9]{{1,18}}$') AS BIGINT) AS bz_score,
           fields[3] AS projects, fields[4] AS link
    FROM (SELECT line_no, regexp_replace(line_text, '\r$', '') AS record,
                 [nullif(if(raw ^@ '"',
                            replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                                || regexp_replace(raw, '^"(?:[^"]|"")*"?', ''),
                            raw), '')
                  FOR raw IN regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS fields
          FROM {lines_table})
    WHERE record NOT IN ('', 'name,bz_score,projects,link') AND len(fields) <= 4"""


def _worklist_sql(permits_query: str) -> str:
    return f"""
    SELECT permit_id, pieces[1] AS id1, pieces[2] AS id2, pieces[3] AS id3,
           'https://permits.example/detail?id1=' || id1 || '&id2=' || id2 || '&id3=' || id3 AS url,
           (row_number() OVER (ORDER BY permit_id) - 1) // 5000 AS batch
    FROM (SELECT DISTINCT permit_id, string_split(permit_id, '-') AS pieces FROM ({permits_query}))
    WHERE len(pieces) >= 3"""


LISTING_LINKS_SQL = f"SELECT line_no, link FROM ({listings_sql('listing_lines')})"

PERMIT_PAGE_WORKLIST_SQL = _worklist_sql(ADU_CANDIDATES_SQL)

PERMIT_PAGE_QUEUE_SQL = f"SELECT permit_id, url FROM ({PERMIT_PAGE_WORKLIST_SQL})"

_BUILDER_NON_ADU_PERMITS_SQL = f"""
SELECT * FROM ({ADU_PERMIT_TAGS_SQL}) QUALIFY NOT is_adu AND bool_or(is_adu) OVER (PARTITION BY license_no)"""

BUILDER_PERMIT_WORKLIST_SQL = (
    f"SELECT permit_id, url, batch FROM ({_worklist_sql(_BUILDER_NON_ADU_PERMITS_SQL)})"
)
