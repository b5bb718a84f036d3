"""Explicit schemas for the input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

PRICE = DecimalType(12, 2)
REVENUE = DecimalType(38, 4)
READING = DecimalType(18, 2)
READING_SUM = DecimalType(28, 2)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, then one nullable field per keyword argument."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TICKET = schema(
    ticket_id=STRING,
    client_id=STRING,
    created_at=STRING,
    request=STRING,
    request_type=STRING,
    priority=STRING,
)
TICKET_FIELDS = tuple(TICKET.names)
ROUTED_TICKET = schema(TICKET, assigned_team=STRING)

# Partition and offset together uniquely identify a message within its topic.
POSITION = schema(msg_partition=LONG, msg_offset=LONG)
POSITION_FIELDS = tuple(POSITION.names)
ROUTED_MESSAGE = schema(POSITION, ROUTED_TICKET)

MESSAGE = schema(
    msg_offset=LONG,
    msg_partition=LONG,
    topic=STRING,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_timestamp=TIMESTAMP,
    timestamp_type=INT,
)

OFFSET_COMMIT = schema(
    consumer_group=STRING, msg_partition=LONG, next_offset=LONG, committed_at=TIMESTAMP
)

SENSOR_READING = schema(
    sensor_id=LONG,
    metric=STRING,
    measured_at=TIMESTAMP,
    reading_value=READING,
    received_at=TIMESTAMP,
)

SENSOR = schema(
    sensor_id=LONG,
    site=STRING,
    production_line=STRING,
    protocol=STRING,
    interval_seconds=INT,
    low_limit=READING,
    high_limit=READING,
)

ORDER = schema(
    order_id=LONG,
    client_id=STRING,
    order_date=DATE,
    order_status=STRING,
    modified_at=TIMESTAMP,
    row_version=LONG,
)

ORDER_DELTA = schema(
    row_version=LONG,
    order_id=LONG,
    change_type=STRING,
    client_id=STRING,
    order_date=DATE,
    order_status=STRING,
    modified_at=TIMESTAMP,
    delivered_at=TIMESTAMP,
)

ORDER_LINE = schema(
    line_id=LONG,
    order_id=LONG,
    product_id=LONG,
    quantity=INT,
    unit_price=PRICE,
    discount=DecimalType(4, 2),
)

ACCOUNT = schema(
    client_id=STRING,
    account_name=STRING,
    segment=STRING,
    nation=STRING,
    region=STRING,
    parent_client_id=STRING,
)

PRODUCT = schema(
    product_id=LONG, product_name=STRING, category=STRING, list_price=PRICE
)
