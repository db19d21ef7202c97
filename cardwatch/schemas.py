"""Fixed schemas of the inputs and stored tables. Every field is nullable."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The customer file: 12 columns, birth date as exported text.
CUSTOMER_FILE_SCHEMA = StructType([
    StructField("cc_num", StringType()),
    StructField("first", StringType()),
    StructField("last", StringType()),
    StructField("gender", StringType()),
    StructField("street", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("zip", StringType()),
    StructField("lat", DoubleType()),
    StructField("long", DoubleType()),
    StructField("job", StringType()),
    StructField("dob", StringType()),
])

# The stored customer table: the birth date is an instant.
CUSTOMER_SCHEMA = StructType(
    [f for f in CUSTOMER_FILE_SCHEMA.fields if f.name != "dob"]
    + [StructField("dob", TimestampType())]
)

# A payment as published on the topic: 12 fields, no label.
PAYMENT_FIELDS = StructType([
    StructField("cc_num", StringType()),
    StructField("first", StringType()),
    StructField("last", StringType()),
    StructField("trans_num", StringType()),
    StructField("trans_date", StringType()),
    StructField("trans_time", StringType()),
    StructField("unix_time", LongType()),
    StructField("category", StringType()),
    StructField("merchant", StringType()),
    StructField("amt", DoubleType()),
    StructField("merch_lat", DoubleType()),
    StructField("merch_long", DoubleType()),
])

# The labelled history: the payment fields plus the label.
LABELLED_PAYMENT_SCHEMA = StructType(
    PAYMENT_FIELDS.fields + [StructField("is_fraud", DoubleType())]
)

# Messages as read from the broker.
MESSAGE_SCHEMA = StructType([
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# The 11 processed columns, in stored order.
PROCESSED_COLUMNS = [
    "cc_num", "trans_num", "trans_time", "category", "merchant", "amt",
    "merch_lat", "merch_long", "distance", "age", "is_fraud",
]

# A stored payment row: processed columns plus provenance.
STORED_PAYMENT_SCHEMA = StructType([
    StructField("cc_num", StringType()),
    StructField("trans_time", TimestampType()),
    StructField("trans_num", StringType()),
    StructField("category", StringType()),
    StructField("merchant", StringType()),
    StructField("amt", DoubleType()),
    StructField("merch_lat", DoubleType()),
    StructField("merch_long", DoubleType()),
    StructField("distance", DoubleType()),
    StructField("age", IntegerType()),
    StructField("is_fraud", DoubleType()),
    StructField("origin", StringType()),
    StructField("write_id", LongType()),
    StructField("batch_id", LongType()),
])

# Columns the model reads from a stored row.
TRAINING_COLUMNS = ["cc_num", "category", "merchant", "distance", "amt", "age", "is_fraud"]

# The run store.
RUN_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("experiment", StringType()),
    StructField("run_name", StringType()),
    StructField("status", StringType()),
    StructField("started_at", TimestampType()),
    StructField("ended_at", TimestampType()),
    StructField("auc", DoubleType()),
    StructField("precision", DoubleType()),
    StructField("recall", DoubleType()),
    StructField("f1_score", DoubleType()),
    StructField("preprocessor_uri", StringType()),
    StructField("model_uri", StringType()),
])

FRAUD_TABLE = "fraud_transactions"
NON_FRAUD_TABLE = "non_fraud_transactions"
CUSTOMER_TABLE = "cardholders"
HISTORY_TABLE = "card_transactions"
MESSAGE_TABLE = "txn_messages"
RUN_TABLE = "model_runs"
# The next exports of the customer file, the labelled payments and the topic.
LATER_CUSTOMER_TABLE = "later_cardholders"
LATER_HISTORY_TABLE = "later_transactions"
LATER_MESSAGE_TABLE = "later_messages"

# Store names as they appear in the ``store``/``source`` columns.
STORE_NAMES = {"fraud": FRAUD_TABLE, "non_fraud": NON_FRAUD_TABLE}
