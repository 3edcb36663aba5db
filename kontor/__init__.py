"""kontor: Spark jobs that turn messy customer and contract exports into analysis-ready tables.

Layers:

* ``kontor.functions``  column expressions (dates, names, addresses, amounts, codes, text keys, hashes)
* ``kontor.sources``    delivered files -> raw tables, raw-table refresh, exports
* ``kontor.operators``  DataFrame -> DataFrame transforms (staging, noise, sampling, resolution, quality)
* ``kontor.streaming``  incremental ingestion of newly delivered partner files
* ``kontor.plans``      named end-to-end jobs of the form ``job(spark, base_dir) -> DataFrame``
"""

__version__ = "0.1.0"
