"""Key routing for publishing: equal keys go to the same partition.

The partition is the first 8 hex digits of the MD5 of the key's UTF-8 bytes, read as an
unsigned number, modulo the topic's partition count. A message without a key is routed by the
decimal text of its sequence number instead. Both Spark and SQL engines can compute this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_partition(key: Column, seq: Column, partitions: Column) -> Column:
    routed = F.coalesce(key.cast("binary"), seq.cast("string").cast("binary"))
    head = F.conv(F.substring(F.md5(routed), 1, 8), 16, 10).cast("long")
    return F.pmod(head, partitions.cast("long")).cast("int")
