"""emporium: marketplace order analytics on Apache Spark.

The package turns landed marketplace files (orders, items, payments,
reviews, products, customers, sellers, geolocation points and category
names) into a typed current-state layer (silver), a star schema (gold) and
business reports.  Every job is a composition of Spark DataFrame and SQL
operators; importing the package starts no Spark work.

Layout:

* ``emporium.entities``  -- the nine landed entities, their keys and columns
* ``emporium.functions`` -- strict text parsers and business rules as Columns
* ``emporium.operators`` -- reusable table operators (newest version per key,
  keyed upsert, calendar, z-order clustering, rank counting, graph rank,
  k-means refinement)
* ``emporium.sources``   -- raw tables, the lake layout, landing files,
  bronze and the ingest manifest
* ``emporium.plans``     -- the silver, gold and report jobs
* ``emporium.streaming`` -- Structured Streaming variants of the loads
"""

__version__ = "0.1.0"
