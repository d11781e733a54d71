"""Spark-native analytics for web access logs, short posts and numeric event streams.

Subpackages:

* ``functions``: column expressions (log parsing, event time, tokens, decoding, numbers).
* ``sources``: declared table schemas, transport decoders and streaming sources.
* ``operators``: DataFrame-to-DataFrame operators (windows, alarms, sessions, ranking,
  upserts, online learning).
* ``plans``: the jobs, each a function of a session and a folder of tables.
* ``streaming``: Structured Streaming forms of the jobs and their restart-safe sinks.
"""

__version__ = "0.1.0"
