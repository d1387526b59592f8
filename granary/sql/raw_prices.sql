-- Raw price table as the first-arrival load of every landed price page leaves it (DuckDB dialect).
WITH pages AS (
    SELECT DISTINCT request_id, country_code, page, fetched_at, body
    FROM price_pages
    WHERE page >= 1
),
meta AS (
    SELECT *,
           coalesce(json_array_length(json_extract(body, '$.records')), 0) AS n,
           coalesce(try_cast(json_extract_string(body, '$.total_count') AS BIGINT), 0) AS total
    FROM pages
),
running AS (
    SELECT *,
           row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn,
           sum(n) OVER (PARTITION BY request_id ORDER BY page
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM meta
),
stops AS (
    SELECT *,
           coalesce(max(CASE WHEN n = 0 OR cum >= total THEN 1 ELSE 0 END)
                    OVER (PARTITION BY request_id ORDER BY page
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stopped
    FROM running
),
counted AS (
    SELECT request_id, country_code, page, fetched_at,
           from_json(json_extract(body, '$.records'), '["JSON"]') AS recs
    FROM stops
    WHERE page = rn AND stopped = 0
),
records AS (
    SELECT request_id, country_code, page, fetched_at,
           unnest(recs) AS rec, generate_subscripts(recs, 1) AS position
    FROM counted
),
fields AS (
    SELECT request_id, country_code, page, position, fetched_at,
           json_extract_string(rec, '$.date') AS d,
           json_extract_string(rec, '$.mktName') AS market_name,
           json_extract_string(rec, '$.cmName') AS commodity,
           json_extract_string(rec, '$.umName') AS unit,
           json_extract_string(rec, '$.currName') AS currency,
           try_cast(json_extract_string(rec, '$.price') AS DECIMAL(12,4)) AS price_local,
           try_cast(json_extract_string(rec, '$.usdprice') AS DECIMAL(12,4)) AS price_usd
    FROM records
),
valid AS (
    SELECT *,
           CAST(date_trunc('month', try_strptime(substr(d, 1, 10), '%Y-%m-%d')) AS DATE) AS time
    FROM fields
    WHERE coalesce(d, '') <> '' AND coalesce(market_name, '') <> '' AND coalesce(commodity, '') <> ''
      AND coalesce(unit, '') <> '' AND coalesce(currency, '') <> ''
),
windowed AS (
    SELECT *
    FROM valid
    WHERE time IS NOT NULL
      AND time >= make_date(CAST(year(fetched_at) AS INTEGER) - 1, 1, 1)
      AND time <= CAST(date_trunc('month', fetched_at) AS DATE)
      AND country_code IN (SELECT country_code FROM countries)
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY time, country_code, market_name, commodity
                              ORDER BY fetched_at, request_id, page, position) AS arrival
    FROM windowed
)
SELECT time, country_code, market_name, commodity, unit, currency, price_local, price_usd,
       fetched_at AS ingested_at
FROM ranked
WHERE arrival = 1
