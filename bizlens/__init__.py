"""Business analytics on Spark DataFrames.

Seven domains share one toolkit:

* ``clickstream``   web visits, product funnels and campaign cohorts
* ``delivery``      food orders, runners, toppings and revenue
* ``subscriptions`` plan journeys, churn and payment schedules
* ``ledger``        node allocations, transactions and balances
* ``weekly``        weekly sales, shares and before/after comparisons
* ``loyalty``       menu spend, visits and points of a restaurant's customers
* ``retail``        basket analysis of a clothing store

Every analysis is a function from DataFrames to a lazy DataFrame built from
Spark's own expressions, so Catalyst plans it and the work runs on executors.
Each domain also has ``jobs``: functions of ``(spark, tables_dir)`` that read
the stored raw tables with declared schemas and run one analysis.
"""

__version__ = "0.1.0"
