"""Declared schemas, value lists and defaults of the claims-risk data model.

Every table is read with the StructType declared here and never inferred, so a
file that drifts from the model fails loudly instead of changing a query.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY_10 = T.DecimalType(10, 2)
MONEY_12 = T.DecimalType(12, 2)
SCORE = T.DecimalType(5, 2)
TS = T.TimestampNTZType()


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


CUSTOMERS = _fields(
    ("customer_id", ID), ("full_name", T.StringType()), ("dob", T.DateType()),
    ("gender", T.StringType()), ("city", T.StringType()), ("state", T.StringType()),
    ("email", T.StringType()), ("phone", T.StringType()), ("created_at", TS),
)

POLICIES = _fields(
    ("policy_id", ID), ("customer_id", ID), ("policy_type", T.StringType()),
    ("start_date", T.DateType()), ("end_date", T.DateType()),
    ("premium_amount", MONEY_10), ("coverage_amount", MONEY_12),
    ("status", T.StringType()), ("created_at", TS),
)

ADJUSTERS = _fields(
    ("adjuster_id", ID), ("full_name", T.StringType()), ("region", T.StringType()),
    ("specialization", T.StringType()), ("hire_date", T.DateType()),
    ("is_active", T.BooleanType()),
)

CLAIMS = _fields(
    ("claim_id", ID), ("policy_id", ID), ("adjuster_id", ID),
    ("incident_date", T.DateType()), ("claim_date", T.DateType()),
    ("claim_amount", MONEY_12), ("approved_amount", MONEY_12),
    ("claim_type", T.StringType()), ("description", T.StringType()),
    ("status", T.StringType()), ("resolution_date", T.DateType()),
)

CLAIM_SUBMISSIONS = _fields(
    ("claim_id", ID), ("policy_id", ID), ("adjuster_id", ID),
    ("incident_date", T.DateType()), ("claim_date", T.DateType()),
    ("claim_amount", MONEY_12), ("claim_type", T.StringType()),
    ("description", T.StringType()), ("channel", T.StringType()), ("received_at", TS),
)

CLAIM_UPDATES = _fields(
    ("claim_id", ID), ("seq", ID), ("status", T.StringType()),
    ("approved_amount", MONEY_12), ("resolution_date", T.DateType()),
    ("changed_by", T.StringType()), ("changed_at", TS), ("loaded_at", TS),
)

FRAUD_FLAGS = _fields(
    ("flag_id", ID), ("claim_id", ID), ("flag_reason", T.StringType()),
    ("risk_score", SCORE), ("flagged_at", TS), ("reviewed_by", ID),
    ("review_outcome", T.StringType()),
)

AUDIT_LOG = _fields(
    ("log_id", ID), ("table_name", T.StringType()), ("record_id", ID),
    ("action", T.StringType()), ("old_value", T.StringType()),
    ("new_value", T.StringType()), ("changed_by", T.StringType()), ("changed_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "policies": POLICIES,
    "adjusters": ADJUSTERS,
    "claims": CLAIMS,
    "claim_submissions": CLAIM_SUBMISSIONS,
    "claim_updates": CLAIM_UPDATES,
    "fraud_flags": FRAUD_FLAGS,
    "audit_log": AUDIT_LOG,
}

# The six tables the model stores; submissions and updates are input feeds.
STORED_TABLES = ("customers", "policies", "adjusters", "claims", "fraud_flags", "audit_log")

# Identity of a stored row: the first column names the record in reports.
RECORD_ID = {
    "customers": "customer_id",
    "policies": "policy_id",
    "adjusters": "adjuster_id",
    "claims": "claim_id",
    "fraud_flags": "flag_id",
    "audit_log": "log_id",
}

# Columns that identify a claims row; rows equal in these are copies of one row.
CLAIM_KEY = ("claim_id", "claim_date")

# Value lists of the enumerated columns, in declaration order (the order sorts by it).
GENDERS = ("M", "F", "Other")
POLICY_TYPES = ("Auto", "Home", "Health", "Life")
POLICY_STATUSES = ("Active", "Expired", "Cancelled")
SPECIALIZATIONS = ("Auto", "Home", "Health", "Life", "General")
CLAIM_TYPES = ("Theft", "Accident", "Medical", "Natural Disaster", "Fire", "Other")
CLAIM_STATUSES = ("Pending", "Under Review", "Approved", "Rejected", "Fraud Suspected")
REVIEW_OUTCOMES = ("Confirmed Fraud", "False Positive", "Under Review")
AUDIT_ACTIONS = ("INSERT", "UPDATE", "DELETE")

OPEN_STATUSES = ("Pending", "Under Review")
FRAUD_SUSPECTED = "Fraud Suspected"

ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("customers", "gender"): GENDERS,
    ("policies", "policy_type"): POLICY_TYPES,
    ("policies", "status"): POLICY_STATUSES,
    ("adjusters", "specialization"): SPECIALIZATIONS,
    ("claims", "claim_type"): CLAIM_TYPES,
    ("claims", "status"): CLAIM_STATUSES,
    ("fraud_flags", "review_outcome"): REVIEW_OUTCOMES,
    ("audit_log", "action"): AUDIT_ACTIONS,
}

# Declared maximum lengths, in Unicode characters.
MAX_LENGTHS: dict[tuple[str, str], int] = {
    ("customers", "full_name"): 100,
    ("customers", "city"): 80,
    ("customers", "state"): 50,
    ("customers", "email"): 120,
    ("customers", "phone"): 20,
    ("adjusters", "full_name"): 100,
    ("adjusters", "region"): 50,
    ("fraud_flags", "flag_reason"): 255,
    ("audit_log", "table_name"): 50,
    ("audit_log", "changed_by"): 100,
}

# Columns the model declares NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "full_name", "dob"),
    "policies": ("policy_id", "customer_id", "policy_type", "start_date", "end_date",
                 "premium_amount", "coverage_amount"),
    "adjusters": ("adjuster_id", "full_name"),
    "claims": ("claim_id", "policy_id", "incident_date", "claim_date", "claim_amount",
               "claim_type"),
    "fraud_flags": ("flag_id", "claim_id"),
    "audit_log": ("log_id",),
}

# Column defaults applied when a row omits the column.
DEFAULT_CLAIM_STATUS = "Pending"
DEFAULT_POLICY_STATUS = "Active"
DEFAULT_REVIEW_OUTCOME = "Under Review"
DEFAULT_CHANGED_BY = "SYSTEM"

# Messages of the admission rule for claims filed on closed policies.
EXPIRED_POLICY_MESSAGE = "Cannot file claim on an expired policy."
CANCELLED_POLICY_MESSAGE = "Cannot file claim on a cancelled policy."
