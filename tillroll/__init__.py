"""tillroll: retail transaction cleaning and sales analytics on Apache Spark.

Raw sales feeds, a product sheet and spreadsheet exports go in; a cleaned,
pseudonymised transaction table and revenue, product, calendar and customer
segment reports come out. Everything is composed from DataFrame operators
(``tillroll.operators``) over readers (``tillroll.sources``) and writers
(``tillroll.sinks``); ``tillroll.plans.jobs`` holds the named jobs and
``tillroll.streaming`` the incremental versions.
"""

__version__ = "0.1.0"
