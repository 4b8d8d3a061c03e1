"""tagtally: subscription-driven hashtag and mention counts on Spark.

Posts land as raw JSON messages; commands arrive as ``subscriber,op,criterion``
text records.  The library counts every ``#hashtag`` and ``@mention`` in the
posts, keeps each criterion's set of subscribers, and sends a subscriber the
current count when they subscribe and every later count until they leave.  The
last count each subscriber received is kept in a keyed statistics store.

Everything is expressed with the DataFrame API so the same code runs on
historical tables (batch) and on landed files or topics (Structured Streaming).
"""

from tagtally.plans.batch import TagWatch

__all__ = ["TagWatch"]
