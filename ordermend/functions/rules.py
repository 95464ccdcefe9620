"""The default sales rules: accepted values, mappings, shapes and labels.

These values define what a clean export looks like. They are plain data so that a caller can
pass different ones to the operators.
"""

# The five order statuses a clean line may carry.
STATUSES = ("new", "paid", "shipped", "delivered", "cancelled")

# Spelling variants of a status that map to a standard one (after trimming and lower-casing).
STATUS_SYNONYMS = {"canceled": "cancelled"}

# The six standard country names.
COUNTRIES = ("Poland", "Germany", "Ukraine", "Czechia", "Netherlands", "Spain")

# Trimmed, upper-cased country codes and names mapped to the standard name.
COUNTRY_ALIASES = {
    "PL": "Poland", "POLAND": "Poland",
    "DE": "Germany", "GERMANY": "Germany",
    "UA": "Ukraine", "UKRAINE": "Ukraine",
    "CZ": "Czechia", "CZECHIA": "Czechia",
    "NL": "Netherlands", "NETHERLANDS": "Netherlands",
    "ES": "Spain", "SPAIN": "Spain",
}

# Whole-value shapes, anchored with \A and \z so that a trailing newline never matches.
ISO_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_FIRST_TIME_PATTERN = r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}\z"
QUANTITY_PATTERN = r"\A[1-9][0-9]*\z"
PLAIN_PRICE_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"

# Characters removed from a price before it is read, and the decimal mark they turn into.
PRICE_SYMBOLS = ("$",)

# The twelve text columns of an exported order line, in export order.
EXPORT_COLUMNS = (
    "order_id", "order_date", "status", "customer_email", "customer_name", "country",
    "city", "sku", "product_name", "category", "quantity", "unit_price",
)

# Reject reasons in priority order; a row gets the first that applies.
REASON_DUPLICATE = "exact duplicate of an earlier row"
REASON_DATE_UNPARSEABLE = "order date not parseable"
REASON_DATE_FUTURE = "order date in the future"
REASON_SKU_UNKNOWN = "SKU not in product master"
REASON_QUANTITY = "quantity missing or not positive"
REASON_PRICE = "unit price not numeric"
REASON_STATUS = "status not recognized"
REASON_COUNTRY = "country not recognized"
REASON_EMAIL = "customer email missing, not recoverable from the order"
REASON_ORDER_ID = "order id missing"
REASON_LINE_TOTAL = "line total out of range"

# A line total must stay below this to fit decimal(12,2).
LINE_TOTAL_LIMIT = 10_000_000_000

# Change-log rules per logged column.
RULE_STATUS = "trim, lowercase, canceled -> cancelled"
RULE_EMAIL = "trim, lowercase"
RULE_EMAIL_RECOVERED = "filled from another line of the same order"
RULE_COUNTRY = "mapped to standard country name"
RULE_CITY = "blank converted to NULL"
RULE_DATE = "converted to ISO timestamp"
RULE_PRICE = "removed currency symbol / decimal comma"
RULE_PRODUCT = "replaced with product master name"
RULE_CATEGORY = "filled from product master"

# Customer segments by number of distinct orders.
SEGMENT_ONE_TIME = "1 one-time"
SEGMENT_REPEAT = "2 repeat (2-5 orders)"
SEGMENT_LOYAL = "3 loyal (6+ orders)"

# Default reference time for "in the future" decisions.
DEFAULT_AS_OF = "2026-01-01 00:00:00"
