"""The jobs, one module per business area.

* ``purchasing`` — purchase-order documents, line pricing, totals, requesters, GL accounts,
  comments, JSON serialisation, lookup and paging footer.
* ``payables`` — payment applications, payment documents and listing pages, voucher
  settlement, open balances, gap-free voucher numbering.
* ``terms`` — payment-terms summaries and discount schedules.
* ``analytics`` — reports: spend, quantiles, PO-invoice variance, aging, duplicate
  invoices, days to pay, receiving backlog, orphan quarantine.
* ``documents`` — the document extract run, published all or nothing.
* ``receiving``, ``vouchers``, ``suppliers``, ``catalog``, ``sales`` — receipts with
  invoice matching and three-way match, voucher documents, the supplier master, items,
  rates and periods, sales-order status.
* ``intake`` — unwrapping, validating, numbering and staging submitted orders.
* ``export``, ``templates`` — import records and files, the export ledger, template files.

Each module has functions over DataFrames and ``run_<job>(spark, tables_folder)``
wrappers that read the tables they need.
"""
