"""strata: a PySpark engine for data-catalog metadata.

Saved catalog API responses (table documents, user and team pages) are landed
as bronze tables, normalised into silver tables and published as gold products:
a domain directory, a catalog summary and one data dictionary per table.  The
same parsed layers feed crawl-health, schema-drift and governance reports.

Every transformation is a ``DataFrame -> DataFrame`` function built from
built-in Spark expressions, so Catalyst plans the whole job and the work stays
distributed however large the catalog grows.
"""

__version__ = "0.1.0"
