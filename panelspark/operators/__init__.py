"""``DataFrame -> DataFrame`` steps over report rows.

``clean`` (selection, fills, parsing, dedup), ``transform`` (the report
transform), ``totals`` (running totals that bound every window task),
``quality`` (reports), ``analysis`` (rankings, trends, correlations),
``merge`` (keyed upsert), ``protect`` (column encryption), ``forecast``,
``anomaly``, ``clustering`` and ``audit``.
"""
