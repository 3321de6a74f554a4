"""Column names, cast rules and table layouts of the transaction data.

The producer, the cleaning job, the staging star schema and the warehouse all
rely on these names and types; they are stated here once and every job reads
them from here.
"""

from __future__ import annotations

import re

# The 52 headers of a source transaction record, in export order.
SOURCE_HEADERS = [
    "Transaction ID", "Transaction Date/Time", "Transaction Amount", "Transaction Type",
    "Transaction Status", "Transaction Channel", "Transaction Notes", "Transaction Risk Score",
    "POS Entry Mode", "Response Time", "Recurring Transaction Flag", "Loyalty Points Earned",
    "Currency", "Account Balance", "Remaining Balance", "IP Address", "Authorization Code",
    "Customer ID", "First Name", "Last Name", "Country", "Birth Date", "Phone Number",
    "Income Bracket", "Cardholder's Gender", "Cardholder's Age", "Bank Name",
    "Card Issuer Country", "Card Type", "Card Expiration Date", "Card Number", "Card CVV",
    "Location_ID_SK", "Address", "City", "Customer State", "Customer Zip Code", "Latitude",
    "Longitude", "Location", "Merchant ID", "Merchant Name", "Merchant Category Code (MCC)",
    "Merchant Rating", "Fraud Flag", "Fraud Detection Method", "Fraud_ID_SK", "Date_ID",
    "Device Information", "Email", "Installment Information", "Cardholder's Income Bracket",
]

# Cleaning renames the timestamp header (a slash is awkward downstream).
TIMESTAMP_SOURCE = "Transaction Date/Time"
TIMESTAMP = "Transaction Date Time"

# Typed columns of a cleaned transaction; every other column stays text.
DOUBLE_COLUMNS = [
    "Account Balance", "Remaining Balance", "Transaction Amount", "Transaction Risk Score",
    "Latitude", "Longitude", "Merchant Rating", "Response Time",
]
INT_COLUMNS = [
    "Authorization Code", "Card CVV", "Cardholder's Age", "Customer Zip Code",
    "Loyalty Points Earned", "Merchant Category Code (MCC)", "Location_ID_SK", "Merchant ID",
]
BOOLEAN_COLUMNS = ["Recurring Transaction Flag", "Fraud Flag"]
LONG_COLUMNS = ["Card Number"]
DATE_COLUMNS = ["Birth Date"]
TIMESTAMP_COLUMNS = [TIMESTAMP]

# Quoted-list text whose first item is kept.
LIST_TEXT_COLUMNS = ["Income Bracket", "Transaction Status"]

# Columns dropped after the device text has been parsed.
DROPPED_COLUMNS = [
    "Device Information", "Email", "Installment Information", "Cardholder's Income Bracket",
]

# Derived columns added by cleaning.
DEVICE_COLUMNS = ["device_type", "os", "browser"]
TIME_PART_COLUMNS = ["Year", "Month", "Day", "Hour", "Minute"]

# Metadata carried with every record landed from the topic.
FEED_METADATA = ["feed_partition", "feed_offset", "published_at", "lake_path"]


def cast_kind(column: str) -> str | None:
    """The cast rule a cleaned column follows, or None for text."""
    for kind, cols in (
        ("double", DOUBLE_COLUMNS), ("int", INT_COLUMNS), ("boolean", BOOLEAN_COLUMNS),
        ("long", LONG_COLUMNS), ("date", DATE_COLUMNS), ("timestamp", TIMESTAMP_COLUMNS),
    ):
        if column in cols:
            return kind
    return None


def snake_case(header: str) -> str:
    """Warehouse-style name of a source header: `Cardholder's Age` -> `cardholder_age`."""
    name = header.lower().replace("'s", "")
    name = re.sub(r"[^0-9a-z]+", "_", name)
    return name.strip("_")


# Star schema staging tables: column lists in staging order.
CUSTOMER_DIMENSION = [
    "Customer ID", "First Name", "Last Name", "Country", "Birth Date", "Phone Number",
    "Income Bracket", "Cardholder's Gender", "Bank Name", "Card Issuer Country", "Card Type",
    "Card Expiration Date", "Cardholder's Age", "Location_ID_SK",
]
LOCATION_DIMENSION = [
    "Location_ID_SK", "Address", "City", "Customer State", "Customer Zip Code", "Latitude",
    "Longitude", "Location",
]
DATE_DIMENSION = ["Date_ID", "Full_date", "Year", "Month", "weekday", "Day", "Hour", "Minute"]
FRAUD_DIMENSION = [
    "Fraud Flag", "Transaction Risk Score", "Transaction Notes", "Fraud Detection Method",
    "Fraud_ID_SK",
]
MERCHANT_DIMENSION = ["Merchant Name", "Merchant ID"]
TRANSACTION_FACT = [
    "Transaction ID", "Customer ID", "Merchant ID", "Transaction Amount", "Transaction Type",
    "Transaction Status", "Transaction Channel", "Response Time", "POS Entry Mode",
    "Recurring Transaction Flag", "Loyalty Points Earned", "Currency", "Account Balance",
    "Remaining Balance", "IP Address", "Date_ID", "Fraud_ID_SK",
]

STAR_TABLES = {
    "date_dimension": DATE_DIMENSION,
    "merchant_dimension": MERCHANT_DIMENSION,
    "location_dimension": LOCATION_DIMENSION,
    "customer_dimension": CUSTOMER_DIMENSION,
    "fraud_dimension": FRAUD_DIMENSION,
    "transaction_fact": TRANSACTION_FACT,
}

# Warehouse mappings: (staging column, warehouse column, warehouse type), in warehouse order.
DATE_MAPPING = [
    ("Full_date", "full_date", "timestamp"), ("Date_ID", "date_id", "bigint"),
    ("Year", "year", "int"), ("Month", "month", "int"), ("weekday", "weekday", "int"),
    ("Day", "day", "int"), ("Hour", "hour", "int"), ("Minute", "minute", "int"),
]
MERCHANT_MAPPING = [
    ("Merchant ID", "merchant_id", "bigint"), ("Merchant Name", "merchant_name", "string"),
]
LOCATION_MAPPING = [
    ("Latitude", "latitude", "float"), ("Longitude", "longitude", "float"),
    ("Location", "location", "string"), ("Customer State", "customer_state", "string"),
    ("Customer Zip Code", "customer_zip_code", "string"), ("City", "city", "string"),
    ("Address", "address", "string"), ("Location_ID_SK", "location_id_sk", "int"),
]
CUSTOMER_MAPPING = [
    ("Bank Name", "bank_name", "string"), ("Birth Date", "birth_date", "date"),
    ("Card Type", "card_type", "string"), ("Cardholder's Gender", "cardholder_gender", "string"),
    ("Country", "country", "string"), ("Customer ID", "customer_id", "string"),
    ("First Name", "first_name", "string"), ("Income Bracket", "income_bracket", "string"),
    ("Last Name", "last_name", "string"), ("Phone Number", "phone_number", "string"),
    ("Card Issuer Country", "card_issuer_country", "string"),
    ("Cardholder's Age", "cardholder_age", "string"),
    ("Card Expiration Date", "card_expiration_date", "string"),
    ("Location_ID_SK", "location_id_sk", "int"),
]
FRAUD_MAPPING = [
    ("Fraud Flag", "fraud_flag", "boolean"),
    ("Transaction Risk Score", "fraud_risk_score", "float"),
    ("Transaction Notes", "transaction_notes", "string"),
    ("Fraud Detection Method", "fraud_detection_method", "string"),
    ("Fraud_ID_SK", "fraud_id_sk", "bigint"),
]
FACT_MAPPING = [
    ("Account Balance", "account_balance", "double"), ("Currency", "currency", "string"),
    ("Loyalty Points Earned", "loyalty_points_earned", "int"),
    ("Recurring Transaction Flag", "recurring_transaction_flag", "boolean"),
    ("Remaining Balance", "remaining_balance", "double"),
    ("Transaction Amount", "transaction_amount", "float"),
    ("Transaction Channel", "transaction_channel", "string"),
    ("Transaction ID", "transaction_id", "string"),
    ("Transaction Status", "transaction_status", "string"),
    ("Transaction Type", "transaction_type", "string"),
    ("Response Time", "response_time", "float"), ("POS Entry Mode", "pos_entry_mode", "string"),
    ("IP Address", "ip_address", "string"), ("Customer ID", "customer_id", "string"),
    ("Date_ID", "date_id", "bigint"), ("Merchant ID", "merchant_id", "bigint"),
    ("Fraud_ID_SK", "fraud_id_sk", "bigint"),
]

# Warehouse tables in load order, with their staging source and mapping.
WAREHOUSE_LOAD_ORDER = [
    ("date_dimension", "date_dimension", DATE_MAPPING),
    ("merchant_dimension", "merchant_dimension", MERCHANT_MAPPING),
    ("location_dimension", "location_dimension", LOCATION_MAPPING),
    ("customer_dimension", "customer_dimension", CUSTOMER_MAPPING),
    ("fraud_dimension", "fraud_dimension", FRAUD_MAPPING),
    ("transaction_fact", "transaction_fact_table", FACT_MAPPING),
]

# The model's 17 features, in the one order used for training and scoring.
CATEGORICAL_FEATURES = [
    "transaction_type", "transaction_notes", "transaction_status", "income_bracket",
    "pos_entry_mode", "browser",
]
NUMERIC_FEATURES = [
    "transaction_amount", "transaction_risk_score", "account_balance",
    "recurring_transaction_flag", "hour", "day", "minute", "cardholder_age",
    "remaining_balance", "merchant_rating", "distance",
]
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
