"""Named jobs over the sensor tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` and returns its result. Where a result can be stated
in plain SQL, the SQL sits beside the job as a constant (``*_SQL``) over the
same table names; the tests compare the two.
"""
