"""Schema definitions for all input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Price and trend CSV columns are mapped by position. Headers vary between files and are ignored.
PRICE_FILE = schema(
    date_text=STRING,
    price_text=STRING,
    open_text=STRING,
    high_text=STRING,
    low_text=STRING,
    vol_text=STRING,
    change_text=STRING,
)
TREND_FILE = schema(week_text=STRING, trend_text=STRING)

_UPLOAD_METADATA = schema(
    upload_id=BIGINT, file_name=STRING, uploaded_at=TIMESTAMP, line_no=INT
)

MANIFEST = schema(ticker=STRING, hist_file=STRING, trend_file=STRING, drop_flag=STRING)
LANDING_FILES = schema(file_path=STRING, modified_at=TIMESTAMP, body=STRING)
BRONZE_PRICES = schema(_UPLOAD_METADATA, PRICE_FILE)
BRONZE_TRENDS = schema(_UPLOAD_METADATA, TREND_FILE)
STORED_PRICES = schema(ticker=STRING, quote_date=DATE, price=FLOAT)
STORED_TRENDS = schema(ticker=STRING, week_date=DATE, g_trend=INT)
PRICE_UPDATES = schema(schema(update_id=BIGINT), STORED_PRICES, sent_at=TIMESTAMP)
TREND_UPDATES = schema(schema(update_id=BIGINT), STORED_TRENDS, sent_at=TIMESTAMP)

SILVER_PRICES = schema(ticker=STRING, date=DATE, price=FLOAT)
SILVER_TRENDS = schema(ticker=STRING, date=DATE, g_trend=INT)
PRICE_MESSAGES = schema(schema(update_id=BIGINT), SILVER_PRICES, sent_at=TIMESTAMP)
ALIGNED = schema(SILVER_PRICES, g_trend=INT)
GOLD = schema(ALIGNED, pricema=DOUBLE, trendma=DOUBLE)
PUBLISHED = schema(SILVER_PRICES, trend=INT, pricema=DOUBLE, trend_i=DOUBLE)
STATUS = schema(
    ticker=STRING, status=STRING, reason=STRING, dated_rows=BIGINT, undated_rows=BIGINT
)
