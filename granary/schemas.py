"""Declared schemas: landed JSON payloads and the raw, mart and published tables.

Payload numbers are read as wide decimals so that an out-of-range value never
turns a whole page into NULL; the constraint check stops a load that has such
values, and so does narrowing them to the typed columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

WIDE_DECIMAL = T.DecimalType(38, 4)
PRICE_DECIMAL = "decimal(12,4)"
VALUE_DECIMAL = "decimal(15,4)"
SCORE_DECIMAL = "decimal(6,2)"

# One record of the market-price API.
PRICE_RECORD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("mktName", T.StringType()),
        T.StructField("cmName", T.StringType()),
        T.StructField("umName", T.StringType()),
        T.StructField("currName", T.StringType()),
        T.StructField("price", WIDE_DECIMAL),
        T.StructField("usdprice", WIDE_DECIMAL),
    ]
)

# A landed market-price page: {"records": [...], "current_page", "total_count", "requests_per_page"}.
PRICE_PAGE = T.StructType(
    [
        T.StructField("records", T.ArrayType(PRICE_RECORD)),
        T.StructField("current_page", T.IntegerType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("requests_per_page", T.IntegerType()),
    ]
)

# The parts of a price page that the paging decision needs: the record count and total_count.
PRICE_PAGE_META = T.StructType(
    [
        T.StructField("records", T.ArrayType(T.StructType([T.StructField("date", T.StringType())]))),
        T.StructField("total_count", T.LongType()),
    ]
)

# Metadata element of an indicator page; per_page really is a string in the source.
INDICATOR_META = T.StructType(
    [
        T.StructField("page", T.IntegerType()),
        T.StructField("pages", T.IntegerType()),
        T.StructField("per_page", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("sourceid", T.StringType()),
        T.StructField("lastupdated", T.StringType()),
    ]
)

_ID_VALUE = T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])

# One record of the indicator API.
INDICATOR_RECORD = T.StructType(
    [
        T.StructField("indicator", _ID_VALUE),
        T.StructField("country", _ID_VALUE),
        T.StructField("countryiso3code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", WIDE_DECIMAL),
        T.StructField("unit", T.StringType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("decimal", T.IntegerType()),
    ]
)

# A catalogue document: {"result": {"name", "title", "num_resources", "resources": [{format, url}]}}.
CATALOG_DOC = T.StructType(
    [
        T.StructField(
            "result",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("title", T.StringType()),
                    T.StructField("num_resources", T.IntegerType()),
                    T.StructField(
                        "resources",
                        T.ArrayType(
                            T.StructType(
                                [T.StructField("format", T.StringType()), T.StructField("url", T.StringType())]
                            )
                        ),
                    ),
                ]
            ),
        )
    ]
)

RAW_PRICE_KEY = ["time", "country_code", "market_name", "commodity"]
RAW_PRICE_COLUMNS = [
    "time",
    "country_code",
    "market_name",
    "commodity",
    "unit",
    "currency",
    "price_local",
    "price_usd",
    "ingested_at",
]

RAW_INDICATOR_KEY = ["time", "country_code", "indicator_code"]
RAW_INDICATOR_COLUMNS = ["time", "country_code", "indicator_code", "indicator_name", "value", "ingested_at"]

PRICE_MART_KEY = ["period", "country_code", "commodity", "unit", "currency"]
MACRO_MART_KEY = ["period", "country_code", "indicator_code"]
RISK_MART_KEY = ["period", "country_code"]

# Published (serving) tables: key columns and the full column list.
PUBLISHED_PRICES_KEY = ["period", "country_code", "commodity"]
PUBLISHED_PRICES_COLUMNS = [
    "period",
    "country_code",
    "commodity",
    "unit",
    "currency",
    "avg_price_local",
    "avg_price_usd",
    "market_count",
    "null_price_count",
]
PUBLISHED_MACRO_KEY = ["period", "country_code", "indicator_code"]
PUBLISHED_MACRO_COLUMNS = [
    "period",
    "country_code",
    "indicator_code",
    "indicator_name",
    "indicator_value",
    "yoy_change_pct",
]
PUBLISHED_RISK_KEY = ["period", "country_code"]
PUBLISHED_RISK_COLUMNS = ["period", "country_code", "price_trend_score", "inflation_score", "risk_score"]
