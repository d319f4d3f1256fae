"""Column lists of the stage tables, in published order."""

SNAPSHOT = [
    "close_date", "borrower_id", "loan_id", "balance", "dpd", "opened_on",
    "scheduled_first_due", "second_due", "product", "amount",
]
PORTFOLIO = SNAPSHOT + ["first_due"]
FIRST_DUE_SNAPSHOT = PORTFOLIO + ["provisional_fpd"]
FIRST_PAYMENT_WINDOW = ["loan_id", "borrower_id", "first_late_on", "min_dpd", "first_due"]
FIRST_PAYMENT_DEFAULT = [
    "close_date", "borrower_id", "loan_id", "product", "amount", "balance", "fpd_dpd",
    "opened_on", "first_due", "second_due", "window_default", "fpd", "report_year", "report_month",
]
SECOND_PAYMENT_WINDOW = ["loan_id", "borrower_id", "first_late_on", "min_dpd", "second_due"]
SECOND_PAYMENT_DEFAULT = [
    "close_date", "borrower_id", "loan_id", "product", "amount", "balance", "dpd", "opened_on",
    "first_due", "second_due", "window_default", "spd", "first_late_on", "min_dpd",
    "report_year", "report_month",
]
COMBINED_DEFAULTS = [
    "close_date", "borrower_id", "loan_id", "product", "amount", "balance", "fpd_dpd",
    "opened_on", "first_due", "second_due", "fpd", "spd",
]
LATEST_OBSERVATION = [
    "loan_id", "borrower_id", "product_norm", "last_observed_on", "latest_dpd", "credit_status",
]
LATEST_STATUS = [
    "close_date", "borrower_id", "loan_id", "product", "amount", "balance", "dpd", "opened_on",
    "scheduled_first_due", "first_due", "second_due", "last_observed_on", "latest_dpd",
    "credit_status",
]
NEVER_PAY_FLAGS = LATEST_STATUS + ["paid_in_window", "days_since_first_due", "never_pay"]
RISK_CLASSES = NEVER_PAY_FLAGS + ["risk_class"]
NEVER_PAY_REPORT = RISK_CLASSES + ["report_year", "report_month"]
EARLY_DEFAULT_REPORT = [
    "row_rank", "close_date", "borrower_id", "loan_id", "product", "amount", "balance",
    "fpd_dpd", "opened_on", "first_due", "second_due", "fpd", "spd", "never_pay",
    "risk_class", "latest_dpd", "credit_status", "report_year", "report_month",
]
