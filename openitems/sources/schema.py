"""Declared schemas, keys and text limits of the twelve ERP extracts.

Nothing is inferred from the files: every extract is read with the schema below, so a file whose
columns drift fails loudly instead of silently changing types. Money is ``decimal(18,2)``, dates are
``date`` and ``entered_at`` is a zone-less microsecond timestamp.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums of money: wide enough for any realistic total, and the same type in every output.
TOTAL = T.DecimalType(38, 2)

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "account_transactions": _struct(
        ("transaction_id", _L), ("account_type_code", _I), ("account_id", _S),
        ("company_code", _S), ("office_code", _S), ("transaction_date", _D),
        ("reference_number", _S), ("ref_number", _S), ("payment_due_date", _D),
        ("application_id", _L), ("application_code", _S), ("debit_reason_code", _S),
        ("line_description", _S), ("amount_debit", MONEY), ("amount_credit", MONEY),
        ("current_balance", MONEY), ("entered_at", _TS),
    ),
    "general_ledger": _struct(
        ("ledger_id", _L), ("account_type_code", _I), ("account_id", _S),
        ("amount_debit", MONEY), ("amount_credit", MONEY), ("posting_date", _D),
        ("entered_at", _TS),
    ),
    "payments": _struct(
        ("payment_id", _L), ("account_type_code", _I), ("account_id", _S),
        ("payment_date", _D), ("amount", MONEY),
    ),
    "invoice_headers": _struct(
        ("invoice_header_id", _L), ("process_code", _S), ("invoice_date", _D),
        ("process_description", _S),
    ),
    "account_master": _struct(
        ("account_type_code", _I), ("account_id", _S), ("payment_term", _I),
        ("sales_channel_code", _S), ("customer_type_code", _I), ("avg_days_debit", _I),
        ("avg_due_date_debit", _D),
    ),
    "account_descriptions": _struct(
        ("account_type_code", _I), ("account_id", _S), ("lang_code", _S), ("account_name", _S),
    ),
    "account_addresses": _struct(
        ("address_link_id", _L), ("address_type_code", _S), ("address_type_description", _S),
        ("address", _S), ("zip_code", _S), ("district_code", _S), ("district_description", _S),
        ("city_code", _S), ("city_description", _S), ("state_code", _S),
        ("state_description", _S), ("country_code", _S), ("country_description", _S),
        ("tax_office_code", _S), ("tax_office_description", _S), ("tax_number", _S),
    ),
    "account_defaults": _struct(
        ("account_type_code", _I), ("account_id", _S), ("address_link_id", _L),
    ),
    "account_attributes": _struct(
        ("account_type_code", _I), ("account_id", _S), ("attribute01", _S),
        ("attribute02", _S), ("attribute03", _S), ("attribute04", _S), ("attribute05", _S),
    ),
    "account_relations": _struct(
        ("vendor_type_code", _I), ("vendor_code", _S), ("account_id", _S),
    ),
    "salesperson_assignments": _struct(
        ("account_type_code", _I), ("account_id", _S), ("representative_id", _S),
        ("start_date", _D),
    ),
    "code_labels": _struct(
        ("label_kind", _S), ("code", _S), ("lang_code", _S), ("description", _S),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Declared primary keys. A null lang_code in code_labels counts as a value of its own.
KEYS: dict[str, tuple[str, ...]] = {
    "account_transactions": ("transaction_id",),
    "general_ledger": ("ledger_id",),
    "payments": ("payment_id",),
    "invoice_headers": ("invoice_header_id",),
    "account_addresses": ("address_link_id",),
    "account_master": ("account_type_code", "account_id"),
    "account_defaults": ("account_type_code", "account_id"),
    "account_attributes": ("account_type_code", "account_id"),
    "account_descriptions": ("account_type_code", "account_id", "lang_code"),
    "salesperson_assignments": ("account_type_code", "account_id", "representative_id"),
    "account_relations": ("vendor_type_code", "vendor_code", "account_id"),
    "code_labels": ("label_kind", "code", "lang_code"),
}

# Key parts that may legitimately be null without breaking the key.
NULLABLE_KEY_PARTS: dict[str, tuple[str, ...]] = {"code_labels": ("lang_code",)}

# Declared text limits in characters. Columns not listed here are limited to DEFAULT_TEXT_LIMIT.
DEFAULT_TEXT_LIMIT = 50
TEXT_LIMITS: dict[str, int] = {
    # 10 characters
    "company_code": 10, "office_code": 10, "lang_code": 10, "address_type_code": 10,
    "zip_code": 10,
    # 100 characters
    "address_type_description": 100, "district_description": 100, "city_description": 100,
    "state_description": 100, "country_description": 100, "tax_office_description": 100,
    "attribute01": 100, "attribute02": 100, "attribute03": 100, "attribute04": 100,
    "attribute05": 100,
    # 255 characters
    "account_name": 255, "line_description": 255, "process_description": 255, "address": 255,
}
# code_labels.description is the one column whose limit depends on its table.
TABLE_TEXT_LIMITS: dict[tuple[str, str], int] = {("code_labels", "description"): 255}


def text_limit(table: str, column: str) -> int:
    """Declared length limit of a string column."""
    return TABLE_TEXT_LIMITS.get((table, column), TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT))


# Identifier and code columns: compared with trailing spaces removed, case-sensitively. A document's
# application_code is not among them: reports show it as stored, so comparisons trim it themselves.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "account_transactions": ("account_id", "company_code", "office_code", "reference_number",
                             "debit_reason_code"),
    "general_ledger": ("account_id",),
    "payments": ("account_id",),
    "invoice_headers": ("process_code",),
    "account_master": ("account_id", "sales_channel_code"),
    "account_descriptions": ("account_id", "lang_code"),
    "account_addresses": (),
    "account_defaults": ("account_id",),
    "account_attributes": ("account_id",),
    "account_relations": ("vendor_code", "account_id"),
    "salesperson_assignments": ("account_id", "representative_id"),
    "code_labels": ("label_kind", "code", "lang_code"),
}

# Account type codes of the ERP.
CUSTOMER = 3
VENDOR = 1
