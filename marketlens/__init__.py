"""marketlens: customer, retail and marketing analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - explicit schemas, table readers, keyed snapshot stores, JDBC load.
* ``functions`` - ``Column -> Column`` helpers (parsing dirty text, dates, rounding).
* ``operators`` - ``DataFrame -> DataFrame`` analyses (profiling, cleaning, ABC/XYZ,
  RFM, retail, marketing, dashboard measures, attempts, forecasts, models).
* ``plans``     - end-to-end jobs and named queries that read a folder of tables.
* ``streaming`` - restart-safe Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
