"""DuckDB SQL for the collection plan. Queries that parse HTML are tested by brute force instead."""

TRIM_PATTERN = r"'^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$'"

COLLECTION_PLAN = f"""
SELECT search_id, page_no::INTEGER AS page_no,
       regexp_replace(category, {TRIM_PATTERN}, '', 'g') AS category, page_no > 0 AS mapped,
       CASE WHEN page_no > 0 THEN 'https://www.vitrine.example/search?q='
            || replace(search_text, ' ', '+') || '&page=' || page_no END AS url
FROM (SELECT *, unnest(CASE WHEN search_text != '' THEN [1, 2] ELSE [0] END) AS page_no
      FROM category_searches)
"""
