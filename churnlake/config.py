"""Column lists, thresholds and table names of the churn workload.

Everything churn-specific that more than one module needs lives here, so a
deployment with other column names or thresholds changes one object.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Declared columns of a delivered customer extract, in table order.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("extract_ts", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("married", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("number_of_referrals", T.LongType()),
        T.StructField("tenure_in_months", T.LongType()),
        T.StructField("value_deal", T.StringType()),
        T.StructField("phone_service", T.StringType()),
        T.StructField("multiple_lines", T.StringType()),
        T.StructField("internet_service", T.StringType()),
        T.StructField("internet_type", T.StringType()),
        T.StructField("avg_monthly_gb_download", T.LongType()),
        T.StructField("online_security", T.StringType()),
        T.StructField("online_backup", T.StringType()),
        T.StructField("device_protection_plan", T.StringType()),
        T.StructField("premium_support", T.StringType()),
        T.StructField("streaming_tv", T.StringType()),
        T.StructField("streaming_movies", T.StringType()),
        T.StructField("streaming_music", T.StringType()),
        T.StructField("unlimited_data", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("paperless_billing", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("monthly_charge", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("customer_status", T.StringType()),
        T.StructField("churn_category", T.StringType()),
        T.StructField("churn_reason", T.StringType()),
    ]
)

# Columns of the operations feed of customer status changes.
STATUS_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("published_ts", T.TimestampType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("churn_category", T.StringType()),
        T.StructField("churn_reason", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("agent_note", T.StringType()),
    ]
)

# Reference list of states and their sales zones.
STATE_ZONE_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("launch_year", T.LongType()),
        T.StructField("cell_sites", T.LongType()),
    ]
)

KEY = "customer_id"
EXTRACT_TS = "extract_ts"
SOURCE_FILE = "source_file"
STATUS = "customer_status"

# Status values as the business defines them.
CHURNED = "Churned"
STAYED = "Stayed"
JOINED = "Joined"
VALID_STATUSES = (STAYED, CHURNED, JOINED)

# The 13 Yes/No columns that silver stores as 0/1 integers.
YES_NO_COLUMNS = (
    "married",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_support",
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
    "unlimited_data",
    "paperless_billing",
)
TRUTHY = "Yes"

# Null fills applied in silver; three use the spelling "unknow", as the
# published silver table does.
NULL_FILLS = {
    "value_deal": "unknown",
    "churn_category": "unknow",
    "churn_reason": "unknow",
    "internet_type": "unknow",
}

# Tenure buckets: inclusive upper edges in months and their labels; anything
# above the last edge (and a null tenure) is the last label.
TENURE_EDGES = (6, 12, 24)
TENURE_LABELS = ("0-6 months", "7-12 months", "13-24 months", "24+ months")

# Monthly-charge bands: inclusive upper edges and labels.
CHARGE_EDGES = (30.0, 50.0, 70.0, 90.0)
CHARGE_LABELS = ("<= 30", "30-50", "50-70", "70-90", "> 90")

# Age bands: lower edges in whole years and labels.
AGE_EDGES = (30, 45, 60)
AGE_LABELS = ("<30", "30-44", "45-59", "60+")

# Service flags of the churners-by-service gold table.
SHARE_SERVICE_COLUMNS = (
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_support",
    "unlimited_data",
)
# Service flags compared by churn rate.
RATE_SERVICE_COLUMNS = SHARE_SERVICE_COLUMNS + (
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
)

# Columns profiled for distinct values in silver.
DISTINCT_VALUE_COLUMNS = ("gender", "state", "internet_type", "contract", "payment_method")
# Columns whose raw value counts describe the data.
VALUE_COUNT_COLUMNS = ("customer_status", "churn_category", "churn_reason")
# Categorical columns searched for case and spacing variants.
SPELLING_COLUMNS = (
    "gender",
    "state",
    "contract",
    "payment_method",
    "internet_type",
    "customer_status",
) + YES_NO_COLUMNS

# Standard spellings of categories whose values are listed here; states are listed in a table.
STANDARD_VALUES = {
    "gender": ("Female", "Male"),
    "contract": ("Month-to-Month", "One Year", "Two Year"),
    "payment_method": ("Bank Withdrawal", "Credit Card", "Mailed Check", "Mobile Wallet"),
    "internet_type": ("Cable", "DSL", "Fiber Optic"),
    STATUS: VALID_STATUSES,
}

# Model features, in feature-vector order.
NUMERIC_FEATURES = (
    "age",
    "number_of_referrals",
    "tenure_in_months",
    "monthly_charge",
    "total_revenue",
)
CATEGORICAL_FEATURES = (
    "gender",
    "married",
    "state",
    "internet_type",
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_support",
    "contract",
    "payment_method",
)

# Risk bands on the churn probability: High from 0.80, Medium from 0.50.
RISK_HIGH = 0.80
RISK_MEDIUM = 0.50
#: A customer is predicted to churn above this probability, whatever the risk bands.
PREDICT_ABOVE = 0.5

# Reproducible split: md5(customer_id || ':' || seed), first 8 hex digits,
# modulo 100; buckets at or above 100 * train_fraction are test rows.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8

# Payment methods given their own column in the contract-by-payment pivot.
PIVOT_PAYMENTS = ("Bank Withdrawal", "Credit Card", "Mailed Check", "Mobile Wallet")

# Feed lateness: events published more than 30 days after they happened.
LATE_AFTER_SECONDS = 30 * 86400


# Penalties compared when the model is tuned, smallest first, and the number of folds.
PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)
FOLDS = 5


@dataclass(frozen=True)
class TableNames:
    """Where each layer's tables are stored in the catalog."""

    bronze_db: str = "bronze"
    silver_db: str = "silver"
    gold_db: str = "gold"
    bronze: str = "bronze_customer_churn"
    silver: str = "silver_churns_data"
    kpi: str = "kpi_executive_summary"
    status_overview: str = "gold_churn_overview"
    contract_overview: str = "gold_churn_contract_overview"
    reason_overview: str = "gold_churn_reason_overview"
    tenure_overview: str = "gold_churn_mon_overview"
    payment_overview: str = "gold_churn_payment_overview"
    state_overview: str = "gold_churn_state_overview"
    features_overview: str = "gold_churn_features_overview"
    tenure_bucket_overview: str = "gold_churn_tenure_bucket_overview"
    category_overview: str = "gold_churn_category_overview"
    predictions: str = "gold_churns_predictions"
    run_history: str = "churn_model_runs"
    quarantine: str = "extract_quarantine"
    validated: str = "extract_validated"
    load_log: str = "bronze_load_log"
    csv_customers: str = "bronze_csv_customers"
    csv_quarantine: str = "csv_line_quarantine"
    file_quarantine: str = "csv_file_quarantine"
    standardised: str = "silver_churns_standardised"
    silver_builds: str = "silver_builds"
    customer_history: str = "customer_history"
    customer_master: str = "customer_master"
    next_extract_scores: str = "gold_next_extract_scores"
    month_history: str = "gold_month_history"
    survival_curves: str = "gold_survival_curves"
    survival_test: str = "gold_survival_test"
    value_forecast: str = "gold_customer_value_forecast"
    monthly_reach: str = "gold_monthly_reach"


@dataclass(frozen=True)
class ModelParams:
    """Logistic-regression settings: unpenalised maximum likelihood.

    MLlib's default stopping rule converges well inside 0.005 of an exact
    Newton fit's probabilities on these features.
    """

    reg_param: float = 0.0
    max_iter: int = 100
    tol: float = 1e-6
    seed: int = SPLIT_SEED
    train_fraction: float = TRAIN_FRACTION
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES


@dataclass(frozen=True)
class Settings:
    tables: TableNames = field(default_factory=TableNames)
    model: ModelParams = field(default_factory=ModelParams)


DEFAULT = Settings()
