"""Text corpus preparation for LLM training: filtering, deduplication, packing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

* Each row is a separate document, even if its id is null or duplicated, so a duplicate row is
  treated like any other duplicate. Where order matters, ids sort ascending with nulls last.
* Null text is treated as an empty string, and texts are never truncated.
* Extra columns may have any names and values. Reports omit them; filters preserve them.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
recomputing the current step. Results read from that directory and remain valid while it exists.
"""
