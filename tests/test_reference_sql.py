"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from cardwatch.plans import feed, reference_sql, training
from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows

CASES = {
    "parse_device_info": (feed.parse_device_info, reference_sql.PARSE_DEVICE_INFO),
    "unwrap_list_text": (feed.unwrap_list_text, reference_sql.UNWRAP_LIST_TEXT),
    "coordinate_means": (feed.coordinate_means, reference_sql.COORDINATE_MEANS),
    "impute_coordinates": (feed.impute_coordinates, reference_sql.IMPUTE_COORDINATES),
    "calendar_fields": (feed.calendar_fields, reference_sql.CALENDAR_FIELDS),
    "flags_to_int": (feed.flags_to_int, reference_sql.FLAGS_TO_INT),
    "derive_date_key": (feed.derive_date_key, reference_sql.DERIVE_DATE_KEY),
    "quarantine_bad_records": (feed.quarantine_bad_records, reference_sql.QUARANTINE_BAD_RECORDS),
    "data_quality_report": (feed.data_quality_report, reference_sql.DATA_QUALITY_REPORT),
    "late_arrival_report": (feed.late_arrival_report, reference_sql.LATE_ARRIVAL_REPORT),
    "date_dimension": (feed.date_dimension, reference_sql.DATE_DIMENSION),
    "map_date_dimension": (feed.map_date_dimension, reference_sql.MAP_DATE_DIMENSION),
    "map_merchant_dimension": (feed.map_merchant_dimension, reference_sql.MAP_MERCHANT_DIMENSION),
    "map_location_dimension": (feed.map_location_dimension, reference_sql.MAP_LOCATION_DIMENSION),
    "map_customer_dimension": (feed.map_customer_dimension, reference_sql.MAP_CUSTOMER_DIMENSION),
    "map_fraud_dimension": (feed.map_fraud_dimension, reference_sql.MAP_FRAUD_DIMENSION),
    "map_fact_table": (feed.map_fact_table, reference_sql.MAP_FACT_TABLE),
    "merchant_currency_fraud_summary": (feed.merchant_currency_fraud_summary, reference_sql.MERCHANT_CURRENCY_FRAUD_SUMMARY),
    "fraud_summary_by_attribute": (feed.fraud_summary_by_attribute, reference_sql.FRAUD_SUMMARY_BY_ATTRIBUTE),
    "fraud_rollup_by_month_channel": (feed.fraud_rollup_by_month_channel, reference_sql.FRAUD_ROLLUP_BY_MONTH_CHANNEL),
    "fraud_rate_by_hour": (feed.fraud_rate_by_hour, reference_sql.FRAUD_RATE_BY_HOUR),
    "top_merchants_by_fraud_amount": (feed.top_merchants_by_fraud_amount, reference_sql.TOP_MERCHANTS_BY_FRAUD_AMOUNT),
    "customer_fraud_profile": (feed.customer_fraud_profile, reference_sql.CUSTOMER_FRAUD_PROFILE),
    "merchants_missing_from_warehouse": (feed.merchants_missing_from_warehouse, reference_sql.MERCHANTS_MISSING_FROM_WAREHOUSE),
    "assign_merchant_keys": (feed.assign_merchant_keys, reference_sql.ASSIGN_MERCHANT_KEYS),
    "customer_dimension_history": (feed.customer_dimension_history, reference_sql.CUSTOMER_DIMENSION_HISTORY),
    "decode_feed_records": (feed.decode_feed_records, reference_sql.DECODE_FEED_RECORDS),
    "clean_transactions": (feed.clean_transactions, reference_sql.CLEAN_TRANSACTIONS),
    "customer_dimension": (feed.customer_dimension, reference_sql.CUSTOMER_DIMENSION),
    "location_dimension": (feed.location_dimension, reference_sql.LOCATION_DIMENSION),
    "fraud_dimension": (feed.fraud_dimension, reference_sql.FRAUD_DIMENSION),
    "merchant_dimension": (feed.merchant_dimension, reference_sql.MERCHANT_DIMENSION),
    "transaction_fact": (feed.transaction_fact, reference_sql.TRANSACTION_FACT),
    "class_counts": (training.class_counts, reference_sql.CLASS_COUNTS),
    "filter_labelled_class": (training.filter_labelled_class, reference_sql.FILTER_LABELLED_CLASS),
    "confusion_matrix": (training.confusion_matrix, reference_sql.CONFUSION_MATRIX),
    "classification_metrics": (training.classification_metrics, reference_sql.CLASSIFICATION_METRICS),
    "risk_score_roc_auc": (training.risk_score_roc_auc, reference_sql.RISK_SCORE_ROC_AUC),
    "label_encode": (training.label_encode, reference_sql.LABEL_ENCODE),
    "scale_population": (training.scale_population, reference_sql.SCALE_POPULATION),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    base = data_dir(folder)
    df = job(spark, base)
    columns, expected = duck_rows(sql, base)
    assert df.columns == columns
    assert_same_rows(spark_rows(df), expected)
