"""Import staged invoices as ledger vouchers: queue, sessions, mapping, feedback and outcomes.

These modules only transform data. Jobs in `payledger.plans` compose them and write the results.
"""
