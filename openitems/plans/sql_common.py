"""Building blocks of the reference SQL that states, in plain SQL over the raw tables, what several
jobs return. The SQL is written for DuckDB with the raw extracts registered as views under their
table names; tests compare each job with its statement."""

from __future__ import annotations

# Distinct rows of the extracts, codes with trailing spaces removed.
CLEAN_TABLES_SQL = """
docs AS (
  SELECT DISTINCT transaction_id, account_type_code, rtrim(account_id, ' ') AS account_id,
         rtrim(company_code, ' ') AS company_code, rtrim(office_code, ' ') AS office_code,
         transaction_date, rtrim(reference_number, ' ') AS reference_number, ref_number,
         payment_due_date, application_id, rtrim(application_code, ' ') AS application_code,
         application_code AS stored_application_code,
         rtrim(debit_reason_code, ' ') AS debit_reason_code, line_description,
         amount_debit, amount_credit, current_balance, entered_at
  FROM account_transactions),
ledger AS (
  SELECT DISTINCT ledger_id, account_type_code, rtrim(account_id, ' ') AS account_id,
         amount_debit, amount_credit, posting_date, entered_at
  FROM general_ledger),
pays AS (
  SELECT DISTINCT payment_id, account_type_code, rtrim(account_id, ' ') AS account_id,
         payment_date, amount
  FROM payments),
heads AS (
  SELECT DISTINCT invoice_header_id, rtrim(process_code, ' ') AS process_code, invoice_date,
         process_description
  FROM invoice_headers),
master AS (
  SELECT DISTINCT account_type_code, rtrim(account_id, ' ') AS account_id, payment_term,
         rtrim(sales_channel_code, ' ') AS sales_channel_code, customer_type_code,
         avg_days_debit, avg_due_date_debit
  FROM account_master),
rel AS (
  SELECT DISTINCT vendor_type_code, rtrim(vendor_code, ' ') AS vendor_code,
         rtrim(account_id, ' ') AS account_id
  FROM account_relations),
labels AS (
  SELECT DISTINCT rtrim(label_kind, ' ') AS label_kind, rtrim(code, ' ') AS code,
         rtrim(lang_code, ' ') AS lang_code, description
  FROM code_labels),
assign AS (
  SELECT DISTINCT account_type_code, rtrim(account_id, ' ') AS account_id,
         rtrim(representative_id, ' ') AS representative_id, start_date
  FROM salesperson_assignments),
descr AS (
  SELECT DISTINCT account_type_code, rtrim(account_id, ' ') AS account_id,
         rtrim(lang_code, ' ') AS lang_code, account_name
  FROM account_descriptions),
addr AS (SELECT DISTINCT * FROM account_addresses),
defs AS (
  SELECT DISTINCT account_type_code, rtrim(account_id, ' ') AS account_id, address_link_id
  FROM account_defaults),
attrs AS (
  SELECT DISTINCT account_type_code, rtrim(account_id, ' ') AS account_id, attribute01,
         attribute02, attribute03, attribute04, attribute05
  FROM account_attributes)"""

# Ledger rows per customer (own plus linked vendors) and the balance per customer code.
BALANCES_SQL = """
book AS (
  SELECT account_id AS customer_code, amount_debit, amount_credit, posting_date
  FROM ledger WHERE account_type_code = 3
  UNION ALL
  SELECT r.account_id, l.amount_debit, l.amount_credit, l.posting_date
  FROM ledger l JOIN rel r ON r.vendor_type_code = 1 AND r.vendor_code = l.account_id
  WHERE l.account_type_code = 1),
bal AS (
  SELECT customer_code,
         CAST(coalesce(sum(amount_debit), 0) AS DECIMAL(38,2)) AS amount_debit,
         CAST(coalesce(sum(amount_credit), 0) AS DECIMAL(38,2)) AS amount_credit,
         CAST(coalesce(sum(amount_debit), 0) - coalesce(sum(amount_credit), 0)
              AS DECIMAL(38,2)) AS total_balance
  FROM book GROUP BY customer_code)"""

# Consolidated documents, all document columns kept, with the balance looked up by owner code.
CONSOLIDATED_SQL = """
cons0 AS (
  SELECT d.*, 'customer' AS branch, d.account_id AS customer_code, 3 AS owner_type_code,
         d.account_id AS owner_id
  FROM docs d
  WHERE d.account_type_code = 3
    AND d.account_id IN (SELECT account_id FROM master WHERE account_type_code = 3)
  UNION ALL
  SELECT d.*, 'vendor', r.account_id, 1, r.vendor_code
  FROM docs d JOIN rel r ON r.vendor_type_code = d.account_type_code
                        AND r.vendor_code = d.account_id
  WHERE r.vendor_code IN (SELECT account_id FROM master WHERE account_type_code = 1)),
cons AS (
  SELECT c.*, CAST(coalesce(b.total_balance, 0) AS DECIMAL(38,2)) AS total_balance
  FROM cons0 c LEFT JOIN bal b ON b.customer_code = c.owner_id
  WHERE rtrim(c.owner_id, ' ') <> '')"""

# The literal report rows: positive balance, running sum newest first, open rows only.
REPORT_ROWS_SQL = """
ranked AS (
  SELECT *, CAST(sum(current_balance) OVER (
              PARTITION BY customer_code
              ORDER BY transaction_date DESC NULLS LAST, reference_number DESC NULLS LAST)
            AS DECIMAL(38,2)) AS running_balance
  FROM cons WHERE total_balance > 0),
report AS (
  SELECT *, CAST(CASE WHEN running_balance <= total_balance THEN current_balance
                      ELSE total_balance - (running_balance - current_balance) END
                 AS DECIMAL(38,2)) AS remaining_invoice_balance
  FROM ranked WHERE running_balance - current_balance < total_balance)"""


def with_ctes(*parts: str) -> str:
    """Join CTE fragments into one WITH clause."""
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"
