"""DataFrame operators over keyed bar series.

Operators take ``keys`` (the columns that identify one series, by default
``["symbol"]``) and order each series by ``trade_date``. Windows are always
partitioned by ``keys``: one series is bounded by the fixed time span, so a
task never holds more than one series' bars per key.
"""
