"""Writers: files, topics, key-value hashes, search indexes and relational tables.

Every writer has two halves. The encode half is a DataFrame transformation
that turns results into exactly what the target stores (CSV text, message
bytes, documents, hash fields, table rows); it is where the semantics live
and what the tests check. The transport half sends the encoded rows in bulk
from the executors (``foreachPartition``), with one connection per task and
idempotent writes where the target allows, so a retried task or a replayed
micro-batch leaves the target unchanged.
"""
