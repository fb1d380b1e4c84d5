"""dimloom: warehouse loads of code catalogs and a user dimension, written as Spark jobs.

The library reads delimited code catalogs and the application's user table, selects rows
for a full or a daily incremental load, conforms them to fixed layouts, swaps text labels
for catalog codes through distributed lookups, fills missing values, and writes CSV
datasets with row-count audits. Every step is a DataFrame transformation that Catalyst
plans; no step collects table data to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
