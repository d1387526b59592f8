-- CSV price rows of the files the catalogue selects, normalised for the direct path (DuckDB dialect).
WITH ws AS (
    SELECT chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
resources AS (
    SELECT country_code,
           list_filter(from_json(json_extract(body, '$.result.resources'), '[{"format":"VARCHAR","url":"VARCHAR"}]'),
                       lambda x: upper(x.format) = 'CSV')[1].url AS url
    FROM catalog_docs
),
cells AS (
    SELECT r.row_no, c.country_code,
           trim(coalesce(nullif(r.date, ''),
                         CASE WHEN coalesce(r.mp_year, '') <> ''
                                   AND try_cast(trim(r.mp_month, ws.chars) AS INTEGER) BETWEEN 1 AND 12
                              THEN r.mp_year || '-' || lpad(CAST(try_cast(trim(r.mp_month, ws.chars) AS INTEGER) AS VARCHAR), 2, '0') || '-01'
                         END), ws.chars) AS d,
           trim(coalesce(nullif(r.cm_name, ''), nullif(r.cmName, ''), ''), ws.chars) AS commodity,
           trim(coalesce(nullif(r.mkt_name, ''), nullif(r.mktName, ''), ''), ws.chars) AS market,
           trim(coalesce(nullif(r.um_name, ''), nullif(r.umName, ''), ''), ws.chars) AS unit,
           trim(coalesce(nullif(r.cur_name, ''), nullif(r.currName, ''), 'XOF'), ws.chars) AS currency,
           try_cast(trim(coalesce(nullif(r.mp_price, ''), nullif(r.price, '')), ws.chars) AS DOUBLE) AS p
    FROM price_csv_rows r
    JOIN resources c ON c.url = r.source_url
    CROSS JOIN ws
),
parsed AS (
    SELECT *, try_cast(substr(d, 1, 4) AS INTEGER) AS y, try_cast(substr(d, 6, 2) AS INTEGER) AS m
    FROM cells
)
SELECT row_no, make_date(y, m, 1) AS period, country_code, commodity, market, unit, currency,
       CAST(p AS DECIMAL(12,4)) AS price_local
FROM parsed
WHERE m BETWEEN 1 AND 12 AND y >= 2020 AND commodity <> '' AND market <> '' AND p IS NOT NULL AND isfinite(p)
