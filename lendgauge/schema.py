"""Column names and schemas of the lending tables, and the column sets that jobs use by default."""

ROW_ID = "row_id"
SOURCE_ROW = "source_row"
BORROWER_ID = "user_id"
RECORD_SEQUENCE = "record_sequence"
RECORD_KEY = (BORROWER_ID, RECORD_SEQUENCE)
TARGET = "defaulter"
EXPOSURE = "amount"
LOAN_TO_INCOME = "loan_to_income_ratio"

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
UNUSED = "unused"
HELD_OUT_SPLITS = (VALIDATION, TEST)

MODEL_NAME = "model_name"
SCORE_ID = "score_id"
SCORE = "predicted_default_probability"
DEFAULT_THRESHOLD = 0.5
OPERATING_THRESHOLD = 0.56
SEED = 42

# Reports display nulls as MISSING; cleaning and encoding fill nulls with UNKNOWN.
MISSING = "Missing"
UNKNOWN = "Unknown"

# Schemas of the four sheets in a source workbook. The first sheet is the base table that defines the records.
SHEET_SCHEMAS = {
    "loan_information": {
        "user_id": "bigint",
        "loan_category": "string",
        "amount": "double",
        "interest_rate": "double",
        "tenure_years": "bigint",
    },
    "employment": {
        "user_id": "bigint",
        "employment_type": "string",
        "tier_of_employment": "string",
        "industry": "string",
        "role": "string",
        "work_experience": "string",
        "total_income_pa": "double",
    },
    "personal_information": {
        "user_id": "bigint",
        "gender": "string",
        "married": "string",
        "dependents": "bigint",
        "home": "string",
        "pincode": "string",
        "social_profile": "string",
        "is_verified": "string",
    },
    "other_information": {
        "user_id": "bigint",
        "delinq_2yrs": "bigint",
        "total_payment": "double",
        "received_principal": "double",
        "interest_received": "double",
        "number_of_loans": "bigint",
        "defaulter": "bigint",
    },
}

FIELD_TYPES = {
    name: dtype
    for schema in SHEET_SCHEMAS.values()
    for name, dtype in schema.items()
    if name != BORROWER_ID
}
RECORD_COLUMNS = (*RECORD_KEY, *FIELD_TYPES)
CLEANED_COLUMNS = (*RECORD_COLUMNS, LOAN_TO_INCOME)
STRING_COLUMNS = tuple(name for name, dtype in FIELD_TYPES.items() if dtype == "string")
NUMERIC_COLUMNS = tuple(
    name for name, dtype in FIELD_TYPES.items() if dtype != "string"
)

# Data types of all non-string input columns, for file formats without a schema.
COLUMN_TYPES = {
    **{name: FIELD_TYPES[name] for name in NUMERIC_COLUMNS},
    **dict.fromkeys(
        (ROW_ID, SOURCE_ROW, *RECORD_KEY, SCORE_ID, "update_id", "run_id", "limit_id"),
        "bigint",
    ),
    **dict.fromkeys(
        ("file_id", "delivery_id", "node_id", "tree_id", "node_number", "cover"),
        "bigint",
    ),
    **dict.fromkeys((SCORE, "threshold", "leaf_value"), "double"),
    **dict.fromkeys(("is_leaf", "missing_left"), "boolean"),
    **dict.fromkeys(
        (
            "reported_at",
            "loaded_at",
            "scored_at",
            "observed_at",
            "received_at",
            "timestamp_utc",
        ),
        "timestamp_ntz",
    ),
}

# Input columns that remain strings even if all their values look numeric.
DECLARED_STRING_COLUMNS = (
    *STRING_COLUMNS,
    *(SPLIT, MODEL_NAME, "sheet_name", "content", "feature"),
    *("experiment_id", "model_family", "stage", "notes", "params", "metrics"),
    *("metric", "warning_limit", "breach_limit", "frequency", "follow_up"),
)

# Row lineage and bookkeeping columns, as opposed to loan attributes.
METADATA_COLUMNS = (ROW_ID, SOURCE_ROW, SPLIT, "reported_at", "loaded_at")

REPAYMENT_COLUMNS = ("total_payment", "received_principal", "interest_received")
REPAYMENT_RATIO_COLUMNS = (
    "payment_to_amount_ratio",
    "principal_to_amount_ratio",
    "interest_to_amount_ratio",
)

# Quantitative columns for which means, percentiles and correlations are meaningful.
MEASURE_COLUMNS = (
    "amount",
    "interest_rate",
    "total_income_pa",
    "delinq_2yrs",
    *REPAYMENT_COLUMNS,
    LOAN_TO_INCOME,
    *REPAYMENT_RATIO_COLUMNS,
)

# Features available at loan origination.
NUMERIC_APPLICATION_FEATURES = (
    "amount",
    "interest_rate",
    "tenure_years",
    "total_income_pa",
    "dependents",
    LOAN_TO_INCOME,
)
CATEGORICAL_APPLICATION_FEATURES = (
    "loan_category",
    "employment_type",
    "tier_of_employment",
    "work_experience",
    "home",
    "is_verified",
)
