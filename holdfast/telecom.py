"""Column definitions for the telecom churn model. Operators take these column lists as arguments."""

KEY = "row_id"
LABEL = "churn"

# Input features of the serving model and their types, in table order.
FEATURE_TYPES = {
    "tenure": "double",
    "internet_service_fiber_optic": "boolean",
    "contract_two_year": "boolean",
    "payment_method_electronic_check": "boolean",
    "no_internet_service": "int",
    "total_charges": "double",
    "monthly_charges": "double",
    "paperless_billing": "int",
}
FEATURES = tuple(FEATURE_TYPES)
CONTINUOUS_FEATURES = ("tenure", "monthly_charges", "total_charges")

# Categorical columns of the raw subscriber table, in table order.
CATEGORY_COLUMNS = (
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
)
FLAG_COLUMNS = ("gender", "partner", "dependents", "phone_service", "paperless_billing")
ONE_HOT_COLUMNS = tuple(name for name in CATEGORY_COLUMNS if name not in FLAG_COLUMNS)
