"""Incremental jobs over landed objects with Structured Streaming.

Landed objects arrive as Parquet files of object rows in a landing folder. Each job reads that
folder as a stream with a checkpoint, and handles every micro-batch in ``foreachBatch``:

1. the batch is appended to the job's landing log under ``batch_id=<n>`` (overwrite mode, so a
   replayed batch writes the same files again and nothing doubles);
2. the dates the batch touched are recomputed from the log, which holds every object consumed
   so far, and their output partitions are replaced.

Recomputing whole dates needs no streaming state or watermark, so late objects of any age and
re-landed keys are handled exactly, and a stop at any point resumes from the checkpoint.
"""
