"""hourbook: time, billing and company-registry analytics for a professional-services firm.

Every job is a plain function from DataFrames to DataFrames, written with the
DataFrame API so that Catalyst prunes columns, pushes filters into the Parquet
scan and picks join strategies, and so that the same code runs on a laptop or on
a large cluster.

Layout:

* ``hourbook.sources``   -- table schemas, readers and writers
* ``hourbook.functions`` -- reusable column expressions and join helpers
* ``hourbook.operators`` -- the building blocks (reports, billing, loading, ...)
* ``hourbook.plans``     -- named jobs that read a folder of tables and return a result
* ``hourbook.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
