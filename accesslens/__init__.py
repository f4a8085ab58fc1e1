"""accesslens: Spark jobs over database access records.

Two raw inputs feed everything here:

* the column catalog, one row per column of a table on a database server, and
* the query log, one row per SQL statement a client sent to a server.

The library rolls the catalog up into one row per table (a "node",
``host:::port:::db:::table``), turns the query log into access events that say
which client read which columns of which table and when, stores both, and
builds usage, quality, graph and streaming reports on top of them. Every job is
plain DataFrame code over built-in Spark expressions, so Catalyst plans it and
it scales with the cluster.
"""

__version__ = "0.1.0"
