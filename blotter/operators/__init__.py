"""Reusable DataFrame transformations for the jobs. They do not access storage.

Two conventions let them be chained in any order:

- An incident's `date` may be a typed date, as in a store, or an M/D/YYYY string, as in the raw table.
- A row with a weight column `n` from `count_by` or `as_weight` represents `n` incidents. Operators that count
  incidents therefore also accept pre-aggregated counts, so several reports can share one scan.
"""
