"""tripwire: rule-driven detection on tables and event streams, built on Spark.

The library parses raw text and JSON records (plain lines or Kafka-layout
records), computes keyed, sliding-window and trailing-time aggregates, and
applies detection rules that are stored as rows of Spark SQL expressions, so
Catalyst evaluates them like any other column.

Subpackages:

* ``sources``   -- Kafka-layout decoding, text/socket, JDBC connectors.
* ``functions`` -- Column-level helpers (tokenising, JSON fields, dates).
* ``operators`` -- DataFrame -> DataFrame operators (parse, transform, windows).
* ``rules``     -- the rule table: versions, validation, compilation, firing.
* ``plans``     -- named jobs over a folder of input tables.
* ``streaming`` -- Structured Streaming runners with idempotent sinks.
"""

__version__ = "0.1.0"
