"""Input table schemas.

Looping over files does not scale, so each file type is modelled as two tables: one with a row
per file, and one with a row per line or record, keyed by file ID and position in the file.
Positions are unique within a file and may have gaps. Physical row order is not significant.
"""

CANONICAL_COLUMNS = ("Date", "Amount", "Description")
TRANSACTION = ("txn_date", "amount", "description")

TABLE_SCHEMAS = {
    "manifest_lines": "line_no bigint, line_text string",
    "balance_files": "file_id bigint, file_path string",
    "balance_rows": (
        "file_id bigint, row_no bigint, date_text string, amount_text string, "
        "account_name string, arrived_at timestamp_ntz"
    ),
    "account_categories": "account_name string, account_type string",
    "sidecars": "sidecar_id bigint, json_text string",
    "export_files": (
        "file_id bigint, file_path string, ledger_name string, given_sidecar_id bigint, "
        "sibling_sidecar_id bigint, header_text string, received_at timestamp_ntz"
    ),
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "ledger_rows": (
        "ledger_name string, row_no bigint, txn_date date, amount decimal(18,2), "
        "description string"
    ),
    "bill_rows": (
        "ledger_name string, row_no bigint, txn_date date, amount decimal(18,2), "
        "description string"
    ),
    "statement_files": "file_id bigint, file_path string, column_names array<string>",
    "statement_rows": (
        "file_id bigint, row_no bigint, txn_date date, amount double, description string, "
        "spend_category string"
    ),
    "overlap_searches": "search_id bigint, probe_path string, glob_pattern string",
    "stop_words": "word string",
}
