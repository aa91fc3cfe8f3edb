"""Stream-stream interval joins.

Records of two logs pair when their keys are equal and their times lie within
a bound of each other (both bounds inclusive); every matching pair is
emitted.  Joining on the key alone would compare all records of a busy key
with each other.  Instead the time axis is cut into buckets as wide as the
bound: each right record falls in one bucket, each left record is sent to its
own bucket and both neighbours, and the equi-join runs on (key, bucket).  A
busy key is spread over its buckets, every candidate pair is within two bucket
widths, and each true pair is found exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, within_seconds: float) -> DataFrame:
    """Inner join of records with equal keys whose times differ by at most ``within_seconds``.

    Column names of the two sides must not overlap.  Null keys never match.
    """
    width = int(round(within_seconds * 1_000_000))
    lb = F.floor(F.unix_micros(F.col(left_ts)) / F.lit(width)).cast("long")
    rb = F.floor(F.unix_micros(F.col(right_ts)) / F.lit(width)).cast("long")
    lhs = (left.where(F.col(left_key).isNotNull())
               .withColumn("_lbucket", F.explode(F.array(lb - 1, lb, lb + 1))))
    rhs = right.where(F.col(right_key).isNotNull()).withColumn("_rbucket", rb)
    cond = ((lhs[left_key] == rhs[right_key]) & (lhs["_lbucket"] == rhs["_rbucket"])
            & (F.abs(F.unix_micros(lhs[left_ts]) - F.unix_micros(rhs[right_ts])) <= F.lit(width)))
    return lhs.join(rhs, cond, "inner").drop("_lbucket", "_rbucket")
