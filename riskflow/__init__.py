"""riskflow: WiFi-risk and location-anomaly analytics on Apache Spark.

The package turns raw device events (WiFi connections and position fixes) into
clean tables, movement and network features, model scores, risk tiers and
alerts.  Every step is a DataFrame transformation, so Catalyst plans it and
Spark distributes it; nothing is collected to the driver except bounded model
parameters and metric rows.

Layout:

* ``functions``  column expressions (parsing, calendar, geodesy, tiers)
* ``sources``    declared raw schemas, table readers and writers
* ``operators``  DataFrame -> DataFrame jobs (cleaning, features, joins, models)
* ``plans``      end-to-end jobs that read a folder of tables and return a result
* ``streaming``  Structured Streaming versions of ingest, cleaning and alerting
"""

__version__ = "0.1.0"
