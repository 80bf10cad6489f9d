"""Ready-made jobs over a folder of landed tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
Parquet tables ``txn_raw``, ``txn_types``, ``as_of_dates`` and ``txn_drops``,
and returns a DataFrame. They wire the operators together with the parameters
of the transaction feature job; use the operators directly for other
parameters.
"""
