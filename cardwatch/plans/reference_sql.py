"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result from the same tables, registered as
views under their table names. The tests run both and compare. The cleaning
rules are restated here in plain SQL: JSON decoding, the lenient casts, device
patterns and list unwrapping.
"""

from __future__ import annotations

from cardwatch import schema
from cardwatch.functions.text import DEVICE_PROFILES, DEVICE_TYPE_PATTERN


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_INT_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
_WHOLE_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _cast_sql(kind: str, x: str) -> str:
    if kind in ("int", "long"):
        t = "INTEGER" if kind == "int" else "BIGINT"
        digits = f"regexp_extract({x}, {_lit(_INT_TEXT)}, 1)"
        return f"(CASE WHEN {digits} <> '' THEN TRY_CAST({digits} AS {t}) END)"
    if kind == "double":
        return f"TRY_CAST({x} AS DOUBLE)"
    if kind == "boolean":
        v = f"lower(trim({x}))"
        return (f"(CASE WHEN {v} IN ('t', 'true', 'y', 'yes', '1') THEN true "
                f"WHEN {v} IN ('f', 'false', 'n', 'no', '0') THEN false END)")
    if kind == "date":
        return f"TRY_CAST(trim({x}) AS DATE)"
    if kind == "timestamp":
        return f"TRY_CAST(trim({x}) AS TIMESTAMP)"
    raise ValueError(kind)


def _first_quoted(x: str) -> str:
    return f"string_split({x}, '''')[2]"


def _device(x: str, pattern: str, null_unmatched: bool) -> str:
    if null_unmatched:
        return f"(CASE WHEN regexp_matches({x}, {_lit(pattern)}) THEN regexp_extract({x}, {_lit(pattern)}, 1) END)"
    return f"regexp_extract({x}, {_lit(pattern)}, 1)"


_fields = ",\n    ".join(
    f"j->>{_lit('$.' + _q(h))} AS {_q(h)}" for h in schema.SOURCE_HEADERS
)

# Every landed record with its 52 fields as text (NULL when the value is not a JSON object).
DECODED_FEED_CTE = f"""decoded AS (
  SELECT feed_partition, feed_offset, published_at, lake_path,
    {_fields}
  FROM (SELECT *, CASE WHEN json_type(try(value::JSON)) = 'OBJECT' THEN try(value::JSON) END AS j FROM txn_feed)
)"""


def _clean_select() -> str:
    cols = ["feed_partition", "feed_offset", "published_at", "lake_path"]
    for h in schema.SOURCE_HEADERS:
        if h in schema.DROPPED_COLUMNS:
            continue
        name = schema.TIMESTAMP if h == schema.TIMESTAMP_SOURCE else h
        kind = schema.cast_kind(name)
        if kind:
            cols.append(f"{_cast_sql(kind, _q(h))} AS {_q(name)}")
        elif h in schema.LIST_TEXT_COLUMNS:
            cols.append(f"{_first_quoted(_q(h))} AS {_q(h)}")
        else:
            cols.append(_q(h))
    d = _q("Device Information")
    cols += [
        f"regexp_extract({d}, {_lit(DEVICE_TYPE_PATTERN)}, 1) AS device_type",
        f"{_device(d, DEVICE_PROFILES['staging']['os'], False)} AS os",
        f"{_device(d, DEVICE_PROFILES['staging']['browser'], False)} AS browser",
    ]
    ts = _cast_sql("timestamp", _q(schema.TIMESTAMP_SOURCE))
    cols += [f"year({ts}) AS \"Year\"", f"month({ts}) AS \"Month\"", f"day({ts}) AS \"Day\"",
             f"hour({ts}) AS \"Hour\"", f"minute({ts}) AS \"Minute\""]
    return ",\n    ".join(cols)


# Row-wise cleaned feed (coordinates not filled).
CLEAN_ROWS_CTE = f"""{DECODED_FEED_CTE},
clean AS (
  SELECT {_clean_select()}
  FROM decoded
)"""

_LAT, _LON = _q("Latitude"), _q("Longitude")

# Cleaned feed with missing or NaN coordinates filled by the batch means.
CLEAN_FILLED_CTE = f"""{CLEAN_ROWS_CTE},
means AS (
  SELECT avg(CASE WHEN NOT isnan({_LAT}) THEN {_LAT} END) AS mlat,
         avg(CASE WHEN NOT isnan({_LON}) THEN {_LON} END) AS mlon FROM clean
),
filled AS (
  SELECT * REPLACE (
    CASE WHEN {_LAT} IS NULL OR isnan({_LAT}) THEN (SELECT mlat FROM means) ELSE {_LAT} END AS {_LAT},
    CASE WHEN {_LON} IS NULL OR isnan({_LON}) THEN (SELECT mlon FROM means) ELSE {_LON} END AS {_LON})
  FROM clean
)"""

_TS = _q(schema.TIMESTAMP)
_FLAG = _q("Fraud Flag")
_AMOUNT = _q("Transaction Amount")


def _figures(flag: str = _FLAG, amount: str = _AMOUNT) -> str:
    money = f"CAST(CASE WHEN NOT isnan({amount}) THEN {amount} END AS DECIMAL(38,2))"
    return (f"count(*) AS transactions, count(*) FILTER (WHERE {flag}) AS frauds, "
            f"CAST(count(*) FILTER (WHERE {flag}) AS DOUBLE) / count(*) AS fraud_rate, "
            f"CAST(coalesce(sum(CASE WHEN {flag} THEN {money} END), 0) AS DECIMAL(38,2)) AS fraud_amount")


def _device_info_sql() -> str:
    d = _q("Device Information")
    cols = [f"regexp_extract({d}, {_lit(DEVICE_TYPE_PATTERN)}, 1) AS device_type"]
    for profile in ("staging", "training", "scoring"):
        for field in ("os", "browser"):
            cols.append(f"{_device(d, DEVICE_PROFILES[profile][field], profile == 'training')} AS {profile}_{field}")
    return f"WITH {DECODED_FEED_CTE}\nSELECT feed_partition, feed_offset, {', '.join(cols)} FROM decoded"


# Device type and os/browser under each parsing profile.
PARSE_DEVICE_INFO = _device_info_sql()

# First quoted item of the two list-text fields.
UNWRAP_LIST_TEXT = f"""WITH {DECODED_FEED_CTE}
SELECT feed_partition, feed_offset,
  {_first_quoted(_q('Income Bracket'))} AS income_bracket,
  {_first_quoted(_q('Transaction Status'))} AS transaction_status
FROM decoded"""

# Global coordinate means over values that are neither NULL nor NaN.
COORDINATE_MEANS = f"""WITH {CLEAN_ROWS_CTE}
SELECT avg(CASE WHEN NOT isnan({_LAT}) THEN {_LAT} END) AS mean_latitude,
       avg(CASE WHEN NOT isnan({_LON}) THEN {_LON} END) AS mean_longitude
FROM clean"""

# Coordinates with gaps filled by the means.
IMPUTE_COORDINATES = f"""WITH {CLEAN_FILLED_CTE}
SELECT feed_partition, feed_offset, {_LAT} AS "Latitude", {_LON} AS "Longitude" FROM filled"""

# Full timestamp and Sunday-first day of week.
CALENDAR_FIELDS = f"""WITH {CLEAN_ROWS_CTE}
SELECT feed_partition, feed_offset, {_TS} AS "Full_date", dayofweek({_TS}) + 1 AS weekday FROM clean"""

# Flags as 1/0.
FLAGS_TO_INT = f"""WITH {CLEAN_ROWS_CTE}
SELECT feed_partition, feed_offset,
  CASE WHEN {_FLAG} THEN 1 ELSE 0 END AS fraud_flag,
  CASE WHEN {_q('Recurring Transaction Flag')} THEN 1 ELSE 0 END AS recurring_flag
FROM clean"""

# Given and derived minute keys.
DERIVE_DATE_KEY = f"""WITH {CLEAN_ROWS_CTE}
SELECT feed_partition, feed_offset, "Date_ID" AS given_date_id, strftime({_TS}, '%Y%m%d%H%M') AS date_key FROM clean"""


def _quarantine_sql() -> str:
    ts = _cast_sql("timestamp", f"j->>{_lit('$.' + _q(schema.TIMESTAMP_SOURCE))}")
    amount = _cast_sql("double", f"j->>{_lit('$.' + _q('Transaction Amount'))}")
    tid = f"j->>{_lit('$.' + _q('Transaction ID'))}"
    return f"""SELECT feed_partition, feed_offset, lake_path, value, reason FROM (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN j IS NULL THEN 'bad_json'
    WHEN {tid} IS NULL OR trim({tid}) = '' THEN 'missing_id'
    WHEN {ts} IS NULL THEN 'bad_time'
    WHEN {amount} IS NULL OR isnan({amount}) THEN 'bad_amount'
  END AS reason
  FROM (SELECT *, CASE WHEN json_type(try(value::JSON)) = 'OBJECT' THEN try(value::JSON) END AS j FROM txn_feed)
) WHERE reason IS NOT NULL"""


# Records failing a check, with the first failed reason.
QUARANTINE_BAD_RECORDS = _quarantine_sql()


def _quality_sql() -> str:
    parts = []
    for h in schema.SOURCE_HEADERS:
        x = _q(h)
        name = schema.TIMESTAMP if h == schema.TIMESTAMP_SOURCE else h
        kind = schema.cast_kind(name)
        if kind == "double":
            bad = f"({_cast_sql(kind, x)} IS NULL OR isnan({_cast_sql(kind, x)}))"
        elif kind:
            bad = f"{_cast_sql(kind, x)} IS NULL"
        elif h in schema.LIST_TEXT_COLUMNS:
            bad = f"{_first_quoted(x)} IS NULL"
        else:
            bad = "false"
        blank = f"regexp_matches({x}, '^\\s*$')"
        parts.append(
            f"SELECT {_lit(h)} AS field, count(*) AS rows, count(*) FILTER (WHERE {x} IS NULL) AS absent, "
            f"count(*) FILTER (WHERE {x} IS NOT NULL AND {blank}) AS blank, "
            f"count(*) FILTER (WHERE {x} IS NOT NULL AND NOT {blank} AND {bad}) AS invalid FROM decoded"
        )
    return f"WITH {DECODED_FEED_CTE}\n" + "\nUNION ALL ".join(parts)


# Missing, blank and invalid counts per source field.
DATA_QUALITY_REPORT = _quality_sql()

# Publishing delays per UTC publish date.
LATE_ARRIVAL_REPORT = f"""WITH {CLEAN_ROWS_CTE},
d AS (SELECT CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS publish_date, {_TS} AS ts,
      CAST(floor((epoch_us(published_at) - epoch_us({_TS})) / 1000000.0) AS BIGINT) AS delay FROM clean)
SELECT publish_date, count(*) AS records, count(ts) AS timed,
  count(*) FILTER (WHERE delay > 3600) AS late_hour, count(*) FILTER (WHERE delay > 86400) AS late_day,
  max(delay) AS max_delay_s
FROM d GROUP BY publish_date"""

_DATE_DIM = f"""SELECT DISTINCT "Date_ID", {_TS} AS "Full_date", "Year", "Month", dayofweek({_TS}) + 1 AS weekday,
  "Day", "Hour", "Minute" FROM clean"""

# Distinct date dimension rows.
DATE_DIMENSION = f"WITH {CLEAN_ROWS_CTE}\n{_DATE_DIM}"


def _whole(x: str, t: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {_lit(_WHOLE_TEXT)}) THEN TRY_CAST(trim({x}) AS {t}) END)"


# Warehouse date rows.
MAP_DATE_DIMENSION = f"""WITH {CLEAN_ROWS_CTE}, dd AS ({_DATE_DIM})
SELECT "Full_date" AS full_date, {_whole('"Date_ID"', 'BIGINT')} AS date_id, "Year" AS year, "Month" AS month,
  weekday, "Day" AS day, "Hour" AS hour, "Minute" AS minute FROM dd"""

# Warehouse merchant rows.
MAP_MERCHANT_DIMENSION = f"""WITH {CLEAN_ROWS_CTE}
SELECT CAST("Merchant ID" AS BIGINT) AS merchant_id, "Merchant Name" AS merchant_name
FROM (SELECT DISTINCT "Merchant Name", "Merchant ID" FROM clean)"""

# Warehouse location rows.
MAP_LOCATION_DIMENSION = f"""WITH {CLEAN_FILLED_CTE}
SELECT CAST("Latitude" AS FLOAT) AS latitude, CAST("Longitude" AS FLOAT) AS longitude, "Location" AS location,
  "Customer State" AS customer_state, CAST("Customer Zip Code" AS VARCHAR) AS customer_zip_code, "City" AS city,
  "Address" AS address, "Location_ID_SK" AS location_id_sk
FROM (SELECT DISTINCT "Location_ID_SK", "Address", "City", "Customer State", "Customer Zip Code", "Latitude",
  "Longitude", "Location" FROM filled)"""

_CUSTOMER_SELECT = """"Bank Name" AS bank_name, "Birth Date" AS birth_date, "Card Type" AS card_type,
  "Cardholder's Gender" AS cardholder_gender, "Country" AS country, "Customer ID" AS customer_id,
  "First Name" AS first_name, "Income Bracket" AS income_bracket, "Last Name" AS last_name,
  "Phone Number" AS phone_number, "Card Issuer Country" AS card_issuer_country,
  CAST("Cardholder's Age" AS VARCHAR) AS cardholder_age, "Card Expiration Date" AS card_expiration_date,
  "Location_ID_SK" AS location_id_sk"""

# Warehouse customer rows.
MAP_CUSTOMER_DIMENSION = f"""WITH {CLEAN_ROWS_CTE}
SELECT {_CUSTOMER_SELECT}
FROM (SELECT DISTINCT "Customer ID", "First Name", "Last Name", "Country", "Birth Date", "Phone Number",
  "Income Bracket", "Cardholder's Gender", "Bank Name", "Card Issuer Country", "Card Type",
  "Card Expiration Date", "Cardholder's Age", "Location_ID_SK" FROM clean)"""

# Warehouse fraud rows.
MAP_FRAUD_DIMENSION = f"""WITH {CLEAN_ROWS_CTE}
SELECT "Fraud Flag" AS fraud_flag, CAST("Transaction Risk Score" AS FLOAT) AS fraud_risk_score,
  "Transaction Notes" AS transaction_notes, "Fraud Detection Method" AS fraud_detection_method,
  {_whole('"Fraud_ID_SK"', 'BIGINT')} AS fraud_id_sk
FROM (SELECT DISTINCT "Fraud Flag", "Transaction Risk Score", "Transaction Notes", "Fraud Detection Method",
  "Fraud_ID_SK" FROM clean)"""

# Warehouse fact rows, repeats kept.
MAP_FACT_TABLE = f"""WITH {CLEAN_ROWS_CTE}
SELECT "Account Balance" AS account_balance, "Currency" AS currency, "Loyalty Points Earned" AS loyalty_points_earned,
  "Recurring Transaction Flag" AS recurring_transaction_flag, "Remaining Balance" AS remaining_balance,
  CAST("Transaction Amount" AS FLOAT) AS transaction_amount, "Transaction Channel" AS transaction_channel,
  "Transaction ID" AS transaction_id, "Transaction Status" AS transaction_status,
  "Transaction Type" AS transaction_type, CAST("Response Time" AS FLOAT) AS response_time,
  "POS Entry Mode" AS pos_entry_mode, "IP Address" AS ip_address, "Customer ID" AS customer_id,
  {_whole('"Date_ID"', 'BIGINT')} AS date_id, CAST("Merchant ID" AS BIGINT) AS merchant_id,
  {_whole('"Fraud_ID_SK"', 'BIGINT')} AS fraud_id_sk
FROM clean"""

# Fraud figures per merchant and currency.
MERCHANT_CURRENCY_FRAUD_SUMMARY = f"""WITH {CLEAN_ROWS_CTE}
SELECT "Merchant ID" AS merchant_id, "Currency" AS currency, {_figures()}
FROM clean GROUP BY 1, 2"""

# Fraud figures per channel, country and card type value.
FRAUD_SUMMARY_BY_ATTRIBUTE = f"""WITH {CLEAN_ROWS_CTE}
SELECT 'Transaction Channel' AS attribute, "Transaction Channel" AS value, {_figures()} FROM clean GROUP BY 2
UNION ALL SELECT 'Country', "Country", {_figures()} FROM clean GROUP BY 2
UNION ALL SELECT 'Card Type', "Card Type", {_figures()} FROM clean GROUP BY 2"""

# Fraud figures rolled up from (year, month, channel) to the grand total.
FRAUD_ROLLUP_BY_MONTH_CHANNEL = f"""WITH {CLEAN_ROWS_CTE}
SELECT CAST(grouping("Year") + grouping("Month") + grouping("Transaction Channel") AS INTEGER) AS level,
  "Year" AS year, "Month" AS month, "Transaction Channel" AS channel, {_figures()}
FROM clean GROUP BY ROLLUP ("Year", "Month", "Transaction Channel")"""

# Fraud figures per UTC hour.
FRAUD_RATE_BY_HOUR = f"""WITH {CLEAN_ROWS_CTE}
SELECT "Hour" AS hour, {_figures()} FROM clean WHERE {_TS} IS NOT NULL GROUP BY 1"""

# Twenty merchants with the largest positive fraud amount.
TOP_MERCHANTS_BY_FRAUD_AMOUNT = f"""WITH {CLEAN_ROWS_CTE},
fig AS (SELECT "Merchant ID" AS merchant_id, {_figures()} FROM clean WHERE "Merchant ID" IS NOT NULL GROUP BY 1),
names AS (
  SELECT merchant_id, name AS merchant_name FROM (
    SELECT "Merchant ID" AS merchant_id, "Merchant Name" AS name,
      row_number() OVER (PARTITION BY "Merchant ID" ORDER BY count(*) DESC, "Merchant Name") AS rn
    FROM clean WHERE "Merchant ID" IS NOT NULL AND "Merchant Name" IS NOT NULL GROUP BY 1, 2)
  WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY fraud_amount DESC, merchant_id) AS INTEGER) AS rank, fig.merchant_id,
  merchant_name, transactions, frauds, fraud_rate, fraud_amount
FROM fig LEFT JOIN names USING (merchant_id) WHERE fraud_amount > 0
ORDER BY fraud_amount DESC, merchant_id LIMIT 20"""

# Activity and fraud exposure per customer.
CUSTOMER_FRAUD_PROFILE = f"""WITH {CLEAN_ROWS_CTE}
SELECT "Customer ID" AS customer_id, count(*) AS transactions, count(*) FILTER (WHERE {_FLAG}) AS frauds,
  CAST(coalesce(sum(CASE WHEN {_FLAG} THEN CAST(CASE WHEN NOT isnan({_AMOUNT}) THEN {_AMOUNT} END AS DECIMAL(38,2)) END), 0) AS DECIMAL(38,2)) AS fraud_amount,
  count(DISTINCT "Merchant ID") AS merchants, min({_TS}) AS first_time, max({_TS}) AS last_time
FROM clean WHERE "Customer ID" IS NOT NULL GROUP BY 1"""

# Feed merchant ids absent from the warehouse merchant table.
MERCHANTS_MISSING_FROM_WAREHOUSE = f"""WITH {CLEAN_ROWS_CTE}
SELECT "Merchant ID" AS merchant_id, count(*) AS transactions, min({_TS}) AS first_seen
FROM clean WHERE "Merchant ID" IS NOT NULL
  AND "Merchant ID" NOT IN (SELECT merchant_id FROM dwh_merchants WHERE merchant_id IS NOT NULL)
GROUP BY 1"""

# Keys for feed merchant names: existing ids, then new names numbered after the largest id.
ASSIGN_MERCHANT_KEYS = f"""WITH {CLEAN_ROWS_CTE},
names AS (SELECT DISTINCT "Merchant Name" AS merchant_name FROM clean WHERE "Merchant Name" IS NOT NULL),
known AS (SELECT merchant_name, min(merchant_id) AS k FROM dwh_merchants WHERE merchant_name IS NOT NULL GROUP BY 1),
top AS (SELECT coalesce(max(merchant_id), 0) AS m FROM dwh_merchants)
SELECT merchant_name,
  CAST(coalesce(k, (SELECT m FROM top) + row_number() OVER (PARTITION BY k IS NULL ORDER BY merchant_name)) AS BIGINT) AS merchant_key,
  k IS NULL AS is_new
FROM names LEFT JOIN known USING (merchant_name)"""

_HISTORY_ORDER = ", ".join(f"{c} NULLS FIRST" for c in [
    "ts", "published_at", "feed_partition", "feed_offset", "lake_path", "bank_name", "birth_date",
    "cardholder_gender", "country", "first_name", "income_bracket", "last_name", "phone_number",
    "card_issuer_country", "cardholder_age", "card_expiration_date", "location_id_sk"])

# Customer attribute versions per (customer_id, card_type).
CUSTOMER_DIMENSION_HISTORY = f"""WITH {CLEAN_ROWS_CTE},
m AS (SELECT {_CUSTOMER_SELECT}, {_TS} AS ts, published_at, feed_partition, feed_offset, lake_path
      FROM clean WHERE "Customer ID" IS NOT NULL AND {_TS} IS NOT NULL),
a AS (SELECT *, struct_pack(bank_name, birth_date, cardholder_gender, country, first_name, income_bracket,
        last_name, phone_number, card_issuer_country, cardholder_age, card_expiration_date, location_id_sk) AS attrs
      FROM m),
l AS (SELECT *, lag(attrs) OVER w AS prev, row_number() OVER w AS rn FROM a
      WINDOW w AS (PARTITION BY customer_id, card_type ORDER BY {_HISTORY_ORDER})),
s AS (SELECT * FROM l WHERE rn = 1 OR attrs IS DISTINCT FROM prev)
SELECT bank_name, birth_date, card_type, cardholder_gender, country, customer_id, first_name, income_bracket,
  last_name, phone_number, card_issuer_country, cardholder_age, card_expiration_date, location_id_sk,
  ts AS valid_from,
  lead(ts) OVER (PARTITION BY customer_id, card_type ORDER BY {_HISTORY_ORDER}) AS valid_to,
  lead(ts) OVER (PARTITION BY customer_id, card_type ORDER BY {_HISTORY_ORDER}) IS NULL AS is_current
FROM s"""

# Labelled rows per class, largest first.
CLASS_COUNTS = """SELECT fraud_flag AS label, count(*) AS rows FROM labelled_txns
WHERE fraud_flag IS NOT NULL GROUP BY 1 ORDER BY rows DESC"""

# Fraud rows of the labelled history.
FILTER_LABELLED_CLASS = "SELECT * FROM labelled_txns WHERE fraud_flag = true"

# First five labelled rows.
PREVIEW_ROWS = """SELECT * FROM labelled_txns ORDER BY transaction_id, transaction_date_time NULLS LAST LIMIT 5"""

_RULE = """SELECT CAST(fraud_flag AS INTEGER) AS actual,
  CASE WHEN transaction_risk_score IS NOT NULL AND NOT isnan(transaction_risk_score)
       AND transaction_risk_score >= 0.5 THEN 1 ELSE 0 END AS predicted,
  transaction_risk_score AS score
FROM labelled_txns WHERE fraud_flag IS NOT NULL"""

# Confusion counts of the risk-score rule.
CONFUSION_MATRIX = f"""WITH p AS ({_RULE}), cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT cells.actual, cells.predicted, count(p.actual) AS rows
FROM cells LEFT JOIN p ON p.actual = cells.actual AND p.predicted = cells.predicted GROUP BY 1, 2"""

# Accuracy, precision, recall and F1 of the risk-score rule.
CLASSIFICATION_METRICS = f"""WITH p AS ({_RULE}),
c AS (SELECT count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
  count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn FROM p)
SELECT tp, fp, fn, tn,
  CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c"""

# Exact ROC area of the risk score.
RISK_SCORE_ROC_AUC = f"""WITH p AS (SELECT * FROM ({_RULE}) WHERE score IS NOT NULL AND NOT isnan(score)),
s AS (SELECT score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg FROM p GROUP BY 1),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM r"""


def _label_encode_sql() -> str:
    dev = "device_information"
    cols = {
        "pos_entry_mode": "pos_entry_mode", "transaction_status": "transaction_status",
        "income_bracket": "income_bracket", "merchant_category_code_mcc": "merchant_category_code_mcc",
        "merchant_rating": "merchant_rating", "transaction_type": "transaction_type",
        "os": _device(dev, DEVICE_PROFILES["training"]["os"], True),
        "browser": _device(dev, DEVICE_PROFILES["training"]["browser"], True),
        "transaction_notes": "transaction_notes", "response_time": "response_time",
    }
    src = ", ".join(f"{expr} AS {name}" for name, expr in cols.items())
    out = ", ".join(
        f"CAST(coalesce(dense_rank() OVER (PARTITION BY {n} IS NULL ORDER BY {n}) - 1 + CASE WHEN {n} IS NULL THEN NULL ELSE 0 END, "
        f"(SELECT count(DISTINCT {n}) FROM s)) AS INTEGER) AS {n}_code"
        for n in cols
    )
    return f"WITH s AS (SELECT transaction_id, {src} FROM labelled_txns)\nSELECT transaction_id, {out} FROM s"


# Rank codes of the ten label-encoded columns.
LABEL_ENCODE = _label_encode_sql()


def _scale_sql() -> str:
    cols = ["transaction_amount", "transaction_risk_score", "account_balance", "remaining_balance", "cardholder_age"]
    stats = ", ".join(
        f"avg(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS m_{c}, "
        f"stddev_pop(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS s_{c}"
        for c in cols
    )
    z = ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN NULL WHEN s_{c} = 0 THEN 0.0 "
        f"ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS {c}_z"
        for c in cols
    )
    return f"WITH st AS (SELECT {stats} FROM labelled_txns)\nSELECT transaction_id, {z} FROM labelled_txns, st"


# Population z-scores of five numeric columns.
SCALE_POPULATION = _scale_sql()


# Every landed record with its 52 fields as text.
DECODE_FEED_RECORDS = f"WITH {DECODED_FEED_CTE}\nSELECT * FROM decoded"

# Cleaned records with coordinate gaps filled.
CLEAN_TRANSACTIONS = f"WITH {CLEAN_FILLED_CTE}\nSELECT * FROM filled"


def _distinct_sql(cols: list[str], source: str = "clean", cte: str = CLEAN_ROWS_CTE) -> str:
    return f"WITH {cte}\nSELECT DISTINCT {', '.join(_q(c) for c in cols)} FROM {source}"


# Staging dimensions (distinct over the whole row) and the fact rows.
CUSTOMER_DIMENSION = _distinct_sql(schema.CUSTOMER_DIMENSION)
LOCATION_DIMENSION = _distinct_sql(schema.LOCATION_DIMENSION, "filled", CLEAN_FILLED_CTE)
FRAUD_DIMENSION = _distinct_sql(schema.FRAUD_DIMENSION)
MERCHANT_DIMENSION = _distinct_sql(schema.MERCHANT_DIMENSION)
TRANSACTION_FACT = f"WITH {CLEAN_ROWS_CTE}\nSELECT {', '.join(_q(c) for c in schema.TRANSACTION_FACT)} FROM clean"
