"""lexispark: lexicon curation on Apache Spark.

Entry sources are merged in priority order, the first entry of every exact headword is kept and
labelled, and the lexicon is published as CSV, JSON study materials and a Markdown guide. Jobs over
a folder of source tables are in ``lexispark.jobs``; the DataFrame operators they compose are in
``lexispark.sources``, ``lexispark.operators`` and ``lexispark.sinks``; continuous jobs are in
``lexispark.streaming``.
"""

__version__ = "0.1.0"
