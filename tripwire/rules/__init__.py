"""Detection rules stored as data.

A rule row names its rule set and version, declares the fact it sees
(``fact_schema`` as DDL), and holds Spark SQL expressions: a boolean
``condition`` and a ``message`` for the alert text.  Windowed rules add
``window_kind`` (``sliding`` or ``trailing``), window and slide seconds,
``group_keys``, a row ``prefilter`` and an ``aggregate`` that the condition
sees as ``agg_value``.

The highest valid version of a rule set is the one that runs.  Rules are
code: a version is analysed against an empty data set before use, and a
version that fails keeps the last good one in force.
"""
