"""Incremental jobs over a file listing that grows while runs are still writing.

The listing is read with Structured Streaming's file source; each micro-batch
is merged into stored tables by ``foreachBatch``. Progress lives in a
checkpoint under the session's shared work folder, and every merge is keyed
(by file, or by run and year), so a replayed or restarted batch changes
nothing. Late rows are never dropped: there is no watermark, because a
listing row can arrive days after the file was written and must still count.
"""
