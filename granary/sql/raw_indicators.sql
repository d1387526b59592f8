-- Raw indicator table as the first-arrival load of every landed indicator page leaves it (DuckDB dialect).
WITH pages AS (
    SELECT DISTINCT request_id, page, fetched_at, body
    FROM indicator_pages
    WHERE page >= 1
),
parts AS (
    SELECT request_id, page, fetched_at,
           json_extract(body, '$[0]') AS meta,
           json_extract(body, '$[1]') AS recs
    FROM pages
),
counted AS (
    SELECT request_id, page, fetched_at,
           CASE WHEN json_type(recs) = 'ARRAY' THEN from_json(recs, '["JSON"]') ELSE [] END AS l
    FROM parts
    WHERE page = 1 OR page <= try_cast(json_extract_string(meta, '$.pages') AS INTEGER)
),
records AS (
    SELECT request_id, page, fetched_at, unnest(l) AS rec, generate_subscripts(l, 1) AS position
    FROM counted
),
fields AS (
    SELECT request_id, page, position, fetched_at,
           json_extract_string(rec, '$.date') AS d,
           json_extract_string(rec, '$.countryiso3code') AS country_code,
           coalesce(json_extract_string(rec, '$.indicator.id'), '') AS indicator_code,
           coalesce(json_extract_string(rec, '$.indicator.value'), '') AS indicator_name,
           try_cast(json_extract_string(rec, '$.value') AS DECIMAL(15,4)) AS value
    FROM records
),
valid AS (
    SELECT *, CAST(trim(d) AS INTEGER) AS y
    FROM fields
    WHERE coalesce(d, '') <> '' AND coalesce(country_code, '') <> ''
      AND regexp_matches(d, '^\s*[+-]?[0-9]+\s*$')
),
kept AS (
    SELECT *
    FROM valid
    WHERE country_code IN (SELECT country_code FROM countries)
      AND indicator_code IN ('FP.CPI.TOTL.ZG', 'NY.GDP.PCAP.CD', 'SN.ITK.DEFC.ZS', 'AG.PRD.FOOD.XD', 'SP.POP.TOTL')
      AND (y = year(fetched_at) OR y = year(fetched_at) - 1)
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY y, country_code, indicator_code
                              ORDER BY fetched_at, request_id, page, position) AS arrival
    FROM kept
)
SELECT make_date(y, 1, 1) AS time, country_code, indicator_code, indicator_name, value,
       fetched_at AS ingested_at
FROM ranked
WHERE arrival = 1
