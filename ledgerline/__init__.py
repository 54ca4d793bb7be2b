"""ledgerline: ERP purchasing, payables and sales-order data work on Spark.

Three kinds of job live here, each a DataFrame-to-DataFrame plan over whole tables:

* extracts that turn normalised ERP tables into nested business documents
  (purchase orders, receipts, vouchers, payments, payment terms, suppliers,
  sales-order status) and their flat building blocks;
* order intake that unwraps, validates, numbers and stages JSON sales orders;
* export that renders staged orders as tab-delimited import files and records
  what was exported in an append-only ledger, in batch or as a stream.
"""

from ledgerline.session import build_session, checkpoint_dir
from ledgerline.sources.tables import Tables, read_table

__all__ = ["Tables", "build_session", "checkpoint_dir", "read_table"]
