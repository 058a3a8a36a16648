"""Joining a large table to a small lookup table without shuffling the large one.

Hourly means, delay-value probabilities and file headers are small tables
derived from large ones.  Joined as they are, the planner cannot know they
are small (their size estimate is that of the table they were aggregated
from), so the large side would be shuffled on the join key.  A key such as the
scheduled hour has only a few dozen values, so each of those tasks would
receive a large share of all rows.

``landed_lookup`` writes the small table to the shared folder and reads it
back.  The planner then knows its size in bytes and chooses the join itself:
a broadcast within ``spark.sql.autoBroadcastJoinThreshold``, else a shuffle
join that adaptive execution splits when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.session import Stages


def landed_lookup(small: DataFrame) -> DataFrame:
    """``small`` as a written table of known size."""
    return Stages(small.sparkSession, "lookup").land(small)
