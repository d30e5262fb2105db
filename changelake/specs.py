"""Table specs: the five source tables of the shop database and how their
change history is laid out in the lake.

Each captured table has a single-column key and a fixed list of row fields.
Change rows carry one ``before_<field>`` and one ``after_<field>`` column per
row field, plus the envelope columns listed in :data:`ENVELOPE_COLUMNS`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# Envelope columns of a flat bronze change row, in their stored order.
ENVELOPE_COLUMNS = (
    "op",
    "source_db",
    "source_schema",
    "source_table",
    "source_snapshot",
    "source_tx_id",
    "source_lsn",
    "source_ts_ms",
    "event_ts_ms",
    "kafka_ts",
    "table",
)

# Operation codes of a change envelope.
OP_SNAPSHOT, OP_CREATE, OP_UPDATE, OP_DELETE = "r", "c", "u", "d"


@dataclass(frozen=True)
class TableSpec:
    """One captured table: its name, key, row fields and lake names."""

    name: str
    key: str
    fields: tuple[tuple[str, T.DataType], ...]
    change_table: str
    order_cols: tuple[str, ...] = ("event_ts_ms", "source_lsn")
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def field_names(self) -> list[str]:
        return [f for f, _ in self.fields]

    @property
    def after_key(self) -> str:
        return f"after_{self.key}"

    @property
    def before_key(self) -> str:
        return f"before_{self.key}"

    @property
    def snapshot_name(self) -> str:
        return f"{self.name}_current"

    def topic(self, prefix: str = "shopdb", schema: str = "public") -> str:
        return f"{prefix}.{schema}.{self.name}"

    def value_subject(self, prefix: str = "shopdb", schema: str = "public") -> str:
        return f"{self.topic(prefix, schema)}-value"

    def row_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.fields])


CUSTOMERS = TableSpec(
    "customers",
    "customer_id",
    (
        ("customer_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("country", T.StringType()),
        ("registration_date", T.DateType()),
    ),
    "customer_changes",
)
ORDERS = TableSpec(
    "orders",
    "order_id",
    (
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_date", T.DateType()),
        ("total_amount", MONEY),
        ("status", T.StringType()),
    ),
    "order_changes",
)
ITEMS = TableSpec(
    "items",
    "item_id",
    (
        ("item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("item_name", T.StringType()),
        ("category", T.StringType()),
        ("price", MONEY),
    ),
    "item_changes",
)
PAYMENTS = TableSpec(
    "payments",
    "payment_id",
    (
        ("payment_id", T.LongType()),
        ("order_id", T.LongType()),
        ("payment_amount", MONEY),
        ("payment_method", T.StringType()),
    ),
    "payment_changes",
)
SHIPPINGS = TableSpec(
    "shippings",
    "shipping_id",
    (
        ("shipping_id", T.LongType()),
        ("order_id", T.LongType()),
        ("shipping_method", T.StringType()),
    ),
    "shipping_changes",
)

# The five tables in the order reports list them.
ALL_TABLES: tuple[TableSpec, ...] = (CUSTOMERS, ORDERS, ITEMS, PAYMENTS, SHIPPINGS)
BY_NAME: dict[str, TableSpec] = {s.name: s for s in ALL_TABLES}

# Warehouse wide table: one row per order x item x payment x shipment.
GOLD_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("order_id", T.LongType()),
    ("order_date", T.DateType()),
    ("order_total_amount", MONEY),
    ("item_name", T.StringType()),
    ("item_category", T.StringType()),
    ("item_price", MONEY),
    ("customer_name", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_registration_date", T.DateType()),
    ("payment_amount", MONEY),
    ("payment_method", T.StringType()),
    ("shipping_method", T.StringType()),
    ("updated_at", T.TimestampType()),
)
GOLD_NAMES: tuple[str, ...] = tuple(n for n, _ in GOLD_COLUMNS)
GOLD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in GOLD_COLUMNS])

# Spark's schema of a message-bus record, as the Kafka source exposes it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def spec(name: str) -> TableSpec:
    """Look up a table spec by table name ('orders') or change table name."""
    if name in BY_NAME:
        return BY_NAME[name]
    for s in ALL_TABLES:
        if s.change_table == name:
            return s
    raise KeyError(f"unknown table {name!r}")


def change_schema(s: TableSpec, extra_fields: tuple[tuple[str, T.DataType], ...] = ()) -> T.StructType:
    """Flat bronze schema of one table's change rows."""
    fields = list(s.fields) + list(extra_fields)
    cols = [T.StructField(f"before_{n}", t, True) for n, t in fields]
    cols += [T.StructField(f"after_{n}", t, True) for n, t in fields]
    cols += [
        T.StructField("op", T.StringType(), True),
        T.StructField("source_db", T.StringType(), True),
        T.StructField("source_schema", T.StringType(), True),
        T.StructField("source_table", T.StringType(), True),
        T.StructField("source_snapshot", T.StringType(), True),
        T.StructField("source_tx_id", T.LongType(), True),
        T.StructField("source_lsn", T.LongType(), True),
        T.StructField("source_ts_ms", T.LongType(), True),
        T.StructField("event_ts_ms", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("table", T.StringType(), True),
    ]
    return T.StructType(cols)
