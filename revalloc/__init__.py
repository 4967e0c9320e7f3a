"""Revenue allocation and reconciliation over billing data, on Spark.

Groups unprocessed invoices into numbered batches, totals their bill lines by
revenue code, allocates revenue to ledger regions by table-driven rules,
applies direct and pro-rata discounts in rule order, reconciles each batch to
its control total and publishes audit tables and data-quality findings.
"""
