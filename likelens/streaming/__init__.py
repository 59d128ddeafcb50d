"""Structured Streaming versions of the like and word analyses.

Sources are folders that receive new files (parquet likes, plain text lines); Structured
Streaming tracks which files each micro-batch took in its checkpoint.  Each micro-batch is handed
to a ``foreachBatch`` sink that removes re-delivered likes exactly (against a log of unique likes
in buckets by id, so no late row is ever dropped) and writes its change to the results in a
partition of its own, so a replayed micro-batch overwrites instead of duplicating and a restart
from the checkpoint neither loses nor double counts rows.
"""
