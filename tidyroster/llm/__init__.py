"""Operators that turn a web crawl into training data for language models.

=================  ==========================================================================
``page_archive``   Write pages as WARC records; ``warc`` is the data source that reads them
``language``       Identify languages by compression
``quality``        Learn a calibrated quality score from labelled documents
``simhash``        Cluster near-duplicate documents
``substrings``     Remove long passages duplicated from an earlier document
``leaks``          Detect benchmark contamination in documents, even when reordered
``personal_data``  Detect and redact personal data (PII)
``packing``        Pack documents or conversations into training sequences
``resharding``     Rebalance shards while moving as few bytes as possible
``neighbours``     Search embeddings for their nearest neighbours
=================  ==========================================================================

A *documents* table has ``doc_id bigint`` and ``text string`` columns. Other columns may have any
name: reports ignore them and filters pass them through.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
